-- Ranks after five rounds of the graph saved as adjacency lines.
WITH d AS (SELECT DISTINCT line FROM adjacency_lines WHERE strpos(line, chr(9)) > 1),
s AS (SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS title, substr(line, strpos(line, chr(9)) + 1) AS rest FROM d),
t AS (SELECT title, unnest(list_filter(regexp_split_to_array(rest, '[ \t]+'), lambda x: x <> '' AND x <> 'MAIN' AND x <> title)) AS link FROM s),
pg AS (SELECT s.title, coalesce(list_sort(list_distinct(list(t.link) FILTER (WHERE t.link IS NOT NULL))), []::VARCHAR[]) AS links FROM s LEFT JOIN t ON t.title = s.title GROUP BY s.title),
ae AS (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM pg),
av AS (SELECT title FROM pg UNION SELECT dst FROM ae),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM av),
r1 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM av v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM ae e JOIN r0 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r2 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM av v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM ae e JOIN r1 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r3 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM av v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM ae e JOIN r2 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r4 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM av v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM ae e JOIN r3 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title),
r5 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM av v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM ae e JOIN r4 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title)
SELECT title, rank FROM r5
