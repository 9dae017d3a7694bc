-- Ranks after five rounds at 2007-01-01T00:00:00Z, written out round by round.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), ok AS (
  SELECT * FROM v WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2007-01-01 00:00:00'
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, rev_id DESC) AS rn FROM ok) WHERE rn = 1
), pages AS (
  SELECT title, article_id,
         list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(main, ''), '[ \t]+'),
                   lambda x: x <> '' AND x <> 'MAIN' AND x <> title))) AS links
  FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY ts DESC, rev_id DESC) AS rn2 FROM latest) WHERE rn2 = 1
), edges AS (
  SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM pages
), verts AS (
  SELECT title FROM pages UNION SELECT dst FROM edges
), r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM verts),
r1 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r0 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r2 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r1 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r3 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r2 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r4 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r3 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r5 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r4 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title)
SELECT title, rank FROM r5
