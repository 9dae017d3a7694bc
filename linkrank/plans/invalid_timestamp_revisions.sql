-- Revisions whose time is missing or malformed, with the fault.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
)
SELECT DISTINCT rev_id, article_id, title, ts_text,
       CASE WHEN ts_text IS NULL THEN 'null'
            WHEN ts_text = '' THEN 'empty'
            WHEN NOT (length(ts_text) = 20 AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')) THEN 'shape'
            ELSE 'calendar' END AS reason
FROM v WHERE ts IS NULL
