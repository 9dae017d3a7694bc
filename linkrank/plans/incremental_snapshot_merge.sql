-- Pages of the link graph at 2009-01-01.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), c(cutoff) AS (VALUES (TIMESTAMP '2009-01-01 00:00:00')), ok AS (
  SELECT c.cutoff, v.* FROM v JOIN c ON v.ts IS NOT NULL AND v.ts <= c.cutoff
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cutoff, article_id ORDER BY ts DESC, rev_id DESC) AS rn FROM ok) WHERE rn = 1
), pages AS (
  SELECT cutoff, title, article_id, main,
         list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(main, ''), '[ \t]+'),
                   lambda x: x <> '' AND x <> 'MAIN' AND x <> title))) AS links
  FROM (SELECT *, row_number() OVER (PARTITION BY cutoff, title ORDER BY ts DESC, rev_id DESC) AS rn2 FROM latest) WHERE rn2 = 1
), edges AS (
  SELECT cutoff, title AS src, unnest(links) AS dst, len(links) AS deg FROM pages
), verts AS (
  SELECT cutoff, title FROM pages UNION SELECT cutoff, dst FROM edges
)
SELECT title, article_id, links FROM pages
