-- Titles without a page that one added, removed or replaced character turns into a page at 2009-01-01T00:00:00Z.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, rev_id DESC) AS rn
                 FROM v WHERE ts <= TIMESTAMP '2009-01-01 00:00:00') WHERE rn = 1
), pages AS (
  SELECT title, article_id,
         list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(main, ''), '[ \t]+'),
                   lambda x: x <> '' AND x <> 'MAIN' AND x <> title))) AS links
  FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY ts DESC, rev_id DESC) AS rn2 FROM latest) WHERE rn2 = 1
), edges AS (SELECT title AS src, unnest(links) AS dst FROM pages), states AS (
  SELECT p.title, p.links, coalesce(s.namespace, 0) AS namespace, s.redirect_to FROM pages p LEFT JOIN (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY since DESC) AS rn
                   FROM page_states WHERE since <= TIMESTAMP '2009-01-01 00:00:00') WHERE rn = 1
  ) s USING (article_id)
), refs AS (
  SELECT title, unnest(links) AS target FROM states UNION SELECT title, redirect_to FROM states WHERE redirect_to IS NOT NULL
), missing AS (SELECT target, count(*) AS n_pages FROM refs WHERE target NOT IN (SELECT title FROM pages) GROUP BY target)
SELECT target, title AS page_title, n_pages FROM missing JOIN pages ON CASE length(target) - length(title)
  WHEN 0 THEN len(list_filter(range(1, length(target) + 1), lambda i: substr(target, i, 1) <> substr(title, i, 1))) = 1
  WHEN 1 THEN list_contains([substr(target, 1, i - 1) || substr(target, i + 1) for i in range(1, length(target) + 1)], title)
  WHEN -1 THEN list_contains([substr(title, 1, i - 1) || substr(title, i + 1) for i in range(1, length(title) + 1)], target)
  ELSE false END
