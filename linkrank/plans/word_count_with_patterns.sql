-- Token frequencies after deleting skip-pattern matches, case kept.
WITH p AS (SELECT pattern, min(pattern_id) AS pid FROM skip_patterns GROUP BY pattern),
ps AS (SELECT list(pattern ORDER BY pid) AS pats FROM p), s AS (SELECT CASE WHEN text IS NULL THEN NULL ELSE list_reduce(list_prepend(text, pats), lambda acc, pat: regexp_replace(acc, pat, '', 'g')) END AS text FROM text_lines, ps)
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM s) GROUP BY word
