-- Pages without links at 2007-01-01 with their rank after five rounds.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), c(cutoff) AS (VALUES (TIMESTAMP '2007-01-01 00:00:00')), ok AS (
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
),
r0 AS (SELECT cutoff, title, 1.0::DOUBLE AS rank FROM verts),
r1 AS (
  SELECT v.cutoff, v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (
    SELECT e.cutoff, e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r0 r ON r.cutoff = e.cutoff AND r.title = e.src
    GROUP BY e.cutoff, e.dst) s ON s.cutoff = v.cutoff AND s.dst = v.title),
r2 AS (
  SELECT v.cutoff, v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (
    SELECT e.cutoff, e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r1 r ON r.cutoff = e.cutoff AND r.title = e.src
    GROUP BY e.cutoff, e.dst) s ON s.cutoff = v.cutoff AND s.dst = v.title),
r3 AS (
  SELECT v.cutoff, v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (
    SELECT e.cutoff, e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r2 r ON r.cutoff = e.cutoff AND r.title = e.src
    GROUP BY e.cutoff, e.dst) s ON s.cutoff = v.cutoff AND s.dst = v.title),
r4 AS (
  SELECT v.cutoff, v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (
    SELECT e.cutoff, e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r3 r ON r.cutoff = e.cutoff AND r.title = e.src
    GROUP BY e.cutoff, e.dst) s ON s.cutoff = v.cutoff AND s.dst = v.title),
r5 AS (
  SELECT v.cutoff, v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (
    SELECT e.cutoff, e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r4 r ON r.cutoff = e.cutoff AND r.title = e.src
    GROUP BY e.cutoff, e.dst) s ON s.cutoff = v.cutoff AND s.dst = v.title)
SELECT p.title, p.article_id, r.rank FROM pages p JOIN r5 r ON r.title = p.title WHERE len(p.links) = 0
