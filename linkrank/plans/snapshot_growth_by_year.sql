-- Pages, links, vertices and red links at the start of every year 2002-2011.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), c(cutoff) AS (VALUES (TIMESTAMP '2002-01-01 00:00:00'), (TIMESTAMP '2003-01-01 00:00:00'), (TIMESTAMP '2004-01-01 00:00:00'), (TIMESTAMP '2005-01-01 00:00:00'), (TIMESTAMP '2006-01-01 00:00:00'), (TIMESTAMP '2007-01-01 00:00:00'), (TIMESTAMP '2008-01-01 00:00:00'), (TIMESTAMP '2009-01-01 00:00:00'), (TIMESTAMP '2010-01-01 00:00:00'), (TIMESTAMP '2011-01-01 00:00:00')), ok AS (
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
), inl AS (SELECT cutoff, dst AS title, count(*) AS n FROM edges GROUP BY cutoff, dst),
vx AS (SELECT cutoff, title, bool_or(is_page) AS is_page FROM (SELECT cutoff, title, true AS is_page FROM pages UNION ALL SELECT cutoff, dst, false FROM edges) GROUP BY cutoff, title),
ps AS (SELECT cutoff, count(*) AS n_pages, sum(CASE WHEN len(links) = 0 THEN 1 ELSE 0 END) AS n_dangling, sum(len(links)) AS n_edges,
              sum(CASE WHEN list_contains(raw, title) THEN 1 ELSE 0 END) AS n_self,
              sum(CASE WHEN len(raw) > len(list_distinct(raw)) THEN 1 ELSE 0 END) AS n_repeats
       FROM (SELECT *, list_filter(regexp_split_to_array(coalesce(main, ''), '[ \t]+'), lambda x: x <> '' AND x <> 'MAIN') AS raw FROM pages) GROUP BY cutoff),
vs AS (SELECT cutoff, count(*) AS n_vertices, sum(CASE WHEN is_page THEN 0 ELSE 1 END) AS n_red FROM vx GROUP BY cutoff)
SELECT c.cutoff AS as_of, coalesce(ps.n_pages, 0)::BIGINT AS n_pages, coalesce(ps.n_edges, 0)::BIGINT AS n_edges, coalesce(vs.n_vertices, 0)::BIGINT AS n_vertices, coalesce(vs.n_red, 0)::BIGINT AS n_red
FROM c LEFT JOIN ps USING (cutoff) LEFT JOIN vs USING (cutoff)
