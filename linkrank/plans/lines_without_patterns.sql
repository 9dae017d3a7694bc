-- Every line with each skip-pattern match deleted in pattern order, case kept.
WITH p AS (SELECT pattern, min(pattern_id) AS pid FROM skip_patterns GROUP BY pattern),
ps AS (SELECT list(pattern ORDER BY pid) AS pats FROM p)
SELECT line_id, CASE WHEN text IS NULL THEN NULL ELSE list_reduce(list_prepend(text, pats), lambda acc, pat: regexp_replace(acc, pat, '', 'g')) END AS text FROM text_lines, ps
