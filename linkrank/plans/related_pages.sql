-- The ten pages with the most similar sets of linking pages, for each page at 2009-01-01T00:00:00Z.
WITH  v AS (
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
), edges AS (SELECT title AS src, unnest(links) AS dst FROM pages), links AS (
  SELECT src, dst FROM edges WHERE dst IN (SELECT title FROM pages)
), sizes AS (SELECT dst, count(*) AS n FROM links GROUP BY dst),
pairs AS (
  SELECT a.dst AS title, b.dst AS related, count(*) AS n_common FROM links a JOIN links b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL
), scored AS (
  SELECT title, related, n_common, n_common / (p.n + q.n - n_common)::DOUBLE AS similarity
  FROM pairs JOIN sizes p ON p.dst = title JOIN sizes q ON q.dst = related
), placed AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, related) AS position FROM scored)
SELECT title, position::INTEGER AS position, related, n_common, similarity FROM placed WHERE position <= 10
