-- Saved adjacency lines as one row per page with its link set.
WITH d AS (SELECT DISTINCT line FROM adjacency_lines WHERE strpos(line, chr(9)) > 1),
s AS (SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS title, substr(line, strpos(line, chr(9)) + 1) AS rest FROM d),
t AS (SELECT title, unnest(list_filter(regexp_split_to_array(rest, '[ \t]+'), lambda x: x <> '' AND x <> 'MAIN' AND x <> title)) AS link FROM s),
l AS (SELECT title, list_sort(list_distinct(list(link))) AS links FROM t GROUP BY title)
SELECT s.title, coalesce(l.links, []::VARCHAR[]) AS links, count(*) AS n_lines
FROM s LEFT JOIN l ON s.title = l.title GROUP BY s.title, l.links
