-- Ranks after five rounds of the articles at 2009-01-01T00:00:00Z, with redirects followed.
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
), edges AS (SELECT title AS src, unnest(links) AS dst FROM pages), states AS (
  SELECT p.title, p.links, coalesce(s.namespace, 0) AS namespace, s.redirect_to FROM pages p LEFT JOIN (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY since DESC) AS rn
                   FROM page_states WHERE since <= TIMESTAMP '2009-01-01 00:00:00') WHERE rn = 1
  ) s USING (article_id)
), behind AS (
  SELECT title, redirect_to AS target FROM states WHERE redirect_to IS NOT NULL
  UNION SELECT b.title, s.redirect_to FROM behind b JOIN states s ON s.title = b.target WHERE s.redirect_to IS NOT NULL
), ends AS (
  SELECT title, target FROM behind WHERE target NOT IN (SELECT title FROM states WHERE redirect_to IS NOT NULL)
), articles AS (SELECT title, links FROM states WHERE redirect_to IS NULL AND namespace = 0),
raw AS (SELECT title, unnest(links) AS dst FROM articles),
moved AS (
  SELECT DISTINCT title, dst FROM (
    SELECT r.title, r.dst FROM raw r WHERE r.dst NOT IN (SELECT title FROM states WHERE redirect_to IS NOT NULL)
    UNION ALL SELECT r.title, e.target FROM raw r JOIN ends e ON e.title = r.dst
  ) WHERE dst <> title AND dst NOT IN (SELECT title FROM states WHERE redirect_to IS NULL AND namespace <> 0)
), degrees AS (SELECT title, count(*) AS deg FROM moved GROUP BY title),
verts AS (SELECT title FROM articles UNION SELECT dst FROM moved),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM verts),
r1 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT l.dst, sum(r.rank / d.deg) AS s FROM moved l JOIN degrees d USING (title) JOIN r0 r ON r.title = l.title GROUP BY l.dst) s ON s.dst = v.title),
r2 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT l.dst, sum(r.rank / d.deg) AS s FROM moved l JOIN degrees d USING (title) JOIN r1 r ON r.title = l.title GROUP BY l.dst) s ON s.dst = v.title),
r3 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT l.dst, sum(r.rank / d.deg) AS s FROM moved l JOIN degrees d USING (title) JOIN r2 r ON r.title = l.title GROUP BY l.dst) s ON s.dst = v.title),
r4 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT l.dst, sum(r.rank / d.deg) AS s FROM moved l JOIN degrees d USING (title) JOIN r3 r ON r.title = l.title GROUP BY l.dst) s ON s.dst = v.title),
r5 AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM verts v LEFT JOIN (SELECT l.dst, sum(r.rank / d.deg) AS s FROM moved l JOIN degrees d USING (title) JOIN r4 r ON r.title = l.title GROUP BY l.dst) s ON s.dst = v.title)
SELECT title, rank FROM r5
