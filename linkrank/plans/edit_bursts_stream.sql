-- Runs of edits of an article in which each comes less than 24 hours after the one before.
WITH  v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY ingested_at) AS rn FROM v WHERE ts IS NOT NULL) WHERE rn = 1
), g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY article_id ORDER BY ts, rev_id) >= INTERVAL 24 HOUR, true) AS apart FROM r),
b AS (SELECT *, sum(apart::INTEGER) OVER (PARTITION BY article_id ORDER BY ts, rev_id ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT article_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_revisions, count(DISTINCT editor) AS n_editors
FROM b GROUP BY article_id, burst
