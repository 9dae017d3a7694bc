-- Raw and cleaned outlinks of every distinct revision.
WITH r AS (SELECT DISTINCT rev_id, article_id, title, main FROM revisions),
t AS (SELECT *, list_filter(regexp_split_to_array(coalesce(main, ''), '[ \t]+'), lambda x: x <> '' AND x <> 'MAIN') AS raw FROM r)
SELECT rev_id, article_id, title, raw AS raw_links,
       list_sort(list_distinct(list_filter(raw, lambda x: x <> title))) AS links, len(raw)::INTEGER AS n_raw
FROM t
