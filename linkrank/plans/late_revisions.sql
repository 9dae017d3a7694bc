-- Valid revisions first delivered more than a day after they were made.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), f AS (
  SELECT rev_id, min(article_id) AS article_id, min(ts) AS ts, min(ingested_at) AS first_ingested_at
  FROM v WHERE ts IS NOT NULL GROUP BY rev_id
)
SELECT rev_id, article_id, ts, first_ingested_at,
       floor(epoch(first_ingested_at) - epoch(ts))::BIGINT AS delay_seconds
FROM f WHERE epoch(first_ingested_at) - epoch(ts) >= 86401
