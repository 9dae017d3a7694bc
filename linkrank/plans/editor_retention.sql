-- Editors by the month they started in, and how many of them edit in each later month.
WITH  v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), e AS (
  SELECT DISTINCT editor_id, date_trunc('month', ts)::DATE AS month FROM v WHERE ts IS NOT NULL AND editor_id IS NOT NULL
), c AS (SELECT editor_id, min(month) AS cohort FROM e GROUP BY editor_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, datediff('month', cohort, month)::INTEGER AS months_later, count(*) AS n_editors, any_value(cohort_size) AS cohort_size
FROM e JOIN c USING (editor_id) JOIN s USING (cohort) GROUP BY cohort, month
