-- Titles each article carried, with first and last valid time.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), d AS (SELECT DISTINCT rev_id, article_id, title, ts FROM v WHERE ts IS NOT NULL)
SELECT article_id, title, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_revisions
FROM d GROUP BY article_id, title
