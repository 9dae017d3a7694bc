-- Clicks from Main_Index to every title at 2009-01-01T00:00:00Z; null where no path leads.
WITH RECURSIVE v AS (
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
), edges AS (SELECT title AS src, unnest(links) AS dst FROM pages), verts AS (
  SELECT title FROM pages UNION SELECT dst FROM edges
), reached(title, clicks) USING KEY (title) AS (
  SELECT 'Main_Index', 0
  UNION
  SELECT e.dst, min(r.clicks) + 1 FROM reached r JOIN edges e ON e.src = r.title
  WHERE e.dst NOT IN (SELECT title FROM recurring.reached) GROUP BY e.dst
)
SELECT title, clicks::INTEGER AS clicks FROM verts LEFT JOIN reached USING (title)
