-- Title count, rank total and top title of every link group at 2007-01-01 after five rounds.
WITH RECURSIVE v AS (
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
), par AS (
  SELECT p.title, p.article_id AS id, CASE WHEN m.first_by < p.article_id THEN m.first_by END AS parent
  FROM pages p LEFT JOIN (SELECT dst AS title, min(p2.article_id) AS first_by FROM edges e JOIN pages p2 ON p2.title = e.src GROUP BY dst) m ON m.title = p.title
), walk AS (
  SELECT id, id AS cur, 0 AS depth FROM par
  UNION ALL
  SELECT w.id, p.parent, w.depth + 1 FROM walk w JOIN par p ON p.id = w.cur WHERE p.parent IS NOT NULL
), root AS (
  SELECT id, arg_max(cur, depth) AS group_id FROM walk GROUP BY id
), firsts AS (
  SELECT e.dst AS title, min(p2.article_id) AS first_by FROM edges e JOIN pages p2 ON p2.title = e.src GROUP BY e.dst
), groups AS (
  SELECT p.title, r.group_id, true AS is_page FROM par p JOIN root r ON r.id = p.id
  UNION ALL
  SELECT f.title, r.group_id, false FROM firsts f JOIN root r ON r.id = f.first_by
  WHERE f.title NOT IN (SELECT title FROM pages)
),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM verts),
r1 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM (SELECT title FROM verts) v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r0 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r2 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM (SELECT title FROM verts) v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r1 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r3 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM (SELECT title FROM verts) v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r2 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r4 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM (SELECT title FROM verts) v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r3 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r5 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM (SELECT title FROM verts) v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM edges e JOIN r4 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title)
SELECT g.group_id, count(*) AS n_titles, sum(r.rank) AS rank_sum, arg_min(g.title, (-r.rank, g.title)) AS top_title
FROM groups g JOIN r5 r ON r.title = g.title GROUP BY g.group_id
