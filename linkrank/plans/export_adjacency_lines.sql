-- Canonical adjacency line of every page of the saved adjacency file.
WITH d AS (SELECT DISTINCT line FROM adjacency_lines WHERE strpos(line, chr(9)) > 1),
s AS (SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS title, substr(line, strpos(line, chr(9)) + 1) AS rest FROM d),
t AS (SELECT title, unnest(list_filter(regexp_split_to_array(rest, '[ \t]+'), lambda x: x <> '' AND x <> 'MAIN' AND x <> title)) AS link FROM s),
pg AS (SELECT s.title, coalesce(list_sort(list_distinct(list(t.link) FILTER (WHERE t.link IS NOT NULL))), []::VARCHAR[]) AS links FROM s LEFT JOIN t ON t.title = s.title GROUP BY s.title),
ae AS (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM pg),
av AS (SELECT title FROM pg UNION SELECT dst FROM ae)
SELECT title, title || chr(9) || 'MAIN ' || array_to_string(links, ' ') AS line FROM pg
