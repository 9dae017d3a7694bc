-- Titles that lead to each other both ways at 2009-01-01T00:00:00Z, by every pair of titles that a path joins.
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
), paths AS (
  SELECT src, dst FROM edges UNION SELECT p.src, e.dst FROM paths p JOIN edges e ON e.src = p.dst
), parts AS (
  SELECT v.title, least(v.title, min(b.src)) AS part
  FROM verts v LEFT JOIN (SELECT a.src, a.dst FROM paths a JOIN paths b ON a.src = b.dst AND a.dst = b.src) b ON b.dst = v.title GROUP BY v.title
)
SELECT title, part, count(*) OVER (PARTITION BY part) AS n_titles FROM parts
