-- Ranks after 1 round(s) resumed from the saved rank state lines.
WITH d AS (SELECT DISTINCT line FROM state_lines WHERE strpos(line, chr(9)) > 1),
s AS (SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS title, substr(line, strpos(line, chr(9)) + 1) AS value FROM d),
m AS (SELECT title, substr(value, 1, strpos(value, '--!--') - 1) AS score_text, substr(value, strpos(value, '--!--') + 5) AS rest
      FROM s WHERE strpos(value, '--!--') > 0),
k AS (SELECT title, score_text::DOUBLE AS score, rest FROM m
      WHERE regexp_full_match(score_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
t AS (SELECT title, unnest(list_filter(regexp_split_to_array(rest, '[ \t]+'), lambda x: x <> '' AND x <> 'MAIN' AND x <> title)) AS link FROM k),
l AS (SELECT title, list_sort(list_distinct(list(link))) AS links FROM t GROUP BY title),
g AS (SELECT title, max(score) AS score, bool_or(rest <> '') AS is_page FROM k GROUP BY title),
st AS (SELECT g.title, g.score, CASE WHEN g.is_page THEN coalesce(l.links, []::VARCHAR[]) END AS links
       FROM g LEFT JOIN l ON g.title = l.title),
se AS (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM st WHERE links IS NOT NULL),
sv AS (SELECT title FROM st UNION SELECT dst FROM se),
r0 AS (SELECT sv.title, coalesce(st.score, 1.0::DOUBLE) AS rank FROM sv LEFT JOIN st ON st.title = sv.title),
r1 AS (
  SELECT v.title, 0.15 + 0.85 * coalesce(s.s, 0.0::DOUBLE) AS rank FROM sv v LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.deg) AS s FROM se e JOIN r0 r ON r.title = e.src GROUP BY e.dst) s ON s.dst = v.title)
SELECT r1.title, r1.rank, st.links FROM r1 LEFT JOIN st ON st.title = r1.title
