-- Title count, rank total and top title of every first-mention group at the starts of 2002, 2007 and 2009, five rounds.
WITH RECURSIVE v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), c(cutoff) AS (VALUES (TIMESTAMP '2002-01-01 00:00:00'), (TIMESTAMP '2007-01-01 00:00:00'), (TIMESTAMP '2009-01-01 00:00:00')), ok AS (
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
), firsts AS (
  SELECT e.cutoff, e.dst AS title, min(p2.article_id) AS first_by
  FROM edges e JOIN pages p2 ON p2.cutoff = e.cutoff AND p2.title = e.src GROUP BY e.cutoff, e.dst
), par AS (
  SELECT p.cutoff, p.title, p.article_id AS id, CASE WHEN f.first_by < p.article_id THEN f.first_by END AS parent
  FROM pages p LEFT JOIN firsts f ON f.cutoff = p.cutoff AND f.title = p.title
), walk AS (
  SELECT cutoff, id, id AS cur, 0 AS depth FROM par
  UNION ALL
  SELECT w.cutoff, w.id, p.parent, w.depth + 1 FROM walk w JOIN par p ON p.cutoff = w.cutoff AND p.id = w.cur WHERE p.parent IS NOT NULL
), root AS (
  SELECT cutoff, id, arg_max(cur, depth) AS group_id FROM walk GROUP BY cutoff, id
), groups AS (
  SELECT p.cutoff, p.title, r.group_id FROM par p JOIN root r ON r.cutoff = p.cutoff AND r.id = p.id
  UNION ALL
  SELECT f.cutoff, f.title, r.group_id FROM firsts f JOIN root r ON r.cutoff = f.cutoff AND r.id = f.first_by
  WHERE NOT EXISTS (SELECT 1 FROM pages p WHERE p.cutoff = f.cutoff AND p.title = f.title)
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
SELECT g.cutoff AS as_of, g.group_id, count(*) AS n_titles, sum(r.rank) AS rank_sum, arg_min(g.title, (-r.rank, g.title)) AS top_title
FROM groups g JOIN r5 r ON r.cutoff = g.cutoff AND r.title = g.title GROUP BY g.cutoff, g.group_id
