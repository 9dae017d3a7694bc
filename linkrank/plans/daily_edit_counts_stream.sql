-- Distinct valid revisions and articles per day.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
)
SELECT ts::DATE AS day, count(DISTINCT rev_id) AS n_revisions, count(DISTINCT article_id) AS n_articles FROM v WHERE ts IS NOT NULL GROUP BY 1
