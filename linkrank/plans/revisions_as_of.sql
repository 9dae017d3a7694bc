-- Valid revisions at or before 2007-01-01T00:00:00Z, one row per rev_id, earliest copy's arrival.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
)
SELECT rev_id, article_id, title, ts, editor, editor_id, main, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY ingested_at) AS rn
      FROM v WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2007-01-01 00:00:00') WHERE rn = 1
