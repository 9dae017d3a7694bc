-- Distinct valid revisions, articles and editors per year.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), d AS (SELECT DISTINCT rev_id, article_id, editor, ts FROM v WHERE ts IS NOT NULL)
SELECT year(ts)::INTEGER AS year, count(DISTINCT rev_id) AS n_revisions, count(DISTINCT article_id) AS n_articles,
       count(DISTINCT editor) AS n_editors
FROM d GROUP BY year(ts)
