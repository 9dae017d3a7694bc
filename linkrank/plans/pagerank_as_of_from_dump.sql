-- Ranks after five rounds at 2007-01-01 of the revisions read from the dump text.
WITH r AS (SELECT chunk_id, regexp_replace(unnest(string_split(body, chr(10) || chr(10))), '^\n+', '') AS record FROM dump_chunks),
rr AS (SELECT * FROM r WHERE record <> ''), f AS (
  SELECT *, string_split(record, chr(10)) AS lines, string_split(string_split(record, chr(10))[1], ' ') AS head FROM rr
), typed AS (
  SELECT *, len(lines) AS n_lines,
         CASE WHEN regexp_full_match(coalesce(head[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(head[2] AS BIGINT) END AS article_id,
         CASE WHEN regexp_full_match(coalesce(head[3], ''), '[+-]?[0-9]+') THEN TRY_CAST(head[3] AS BIGINT) END AS rev_id,
         head[4] AS title, head[5] AS ts_text, lines[4] AS main
  FROM f
), parsed AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
         CASE WHEN n_lines < 4 THEN 'short'
              WHEN article_id IS NULL OR rev_id IS NULL THEN 'bad_id'
              WHEN title IS NULL OR title = '' THEN 'no_title' END AS early
  FROM typed
),
v AS (SELECT * FROM parsed WHERE early IS NULL), c(cutoff) AS (VALUES (TIMESTAMP '2007-01-01 00:00:00')), ok AS (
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
SELECT title, rank FROM r5
