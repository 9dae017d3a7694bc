-- Revision, valid and copy counts, span and title count per article.
WITH v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
)
SELECT article_id, count(DISTINCT rev_id) AS n_revisions,
       count(DISTINCT CASE WHEN ts IS NOT NULL THEN rev_id END) AS n_valid,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT title) AS n_titles,
       (count(*) - count(DISTINCT rev_id))::BIGINT AS n_copies
FROM v GROUP BY article_id
