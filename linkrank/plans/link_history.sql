-- Unbroken presences of links: runs of consecutive revisions of an article that have the link.
WITH  v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), r AS (
  SELECT article_id, ts, rev_id, list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(main, ''), '[ \t]+'),
                   lambda x: x <> '' AND x <> 'MAIN' AND x <> title))) AS links
  FROM (SELECT *, row_number() OVER (PARTITION BY article_id, ts ORDER BY rev_id DESC) AS rn FROM v WHERE ts IS NOT NULL) WHERE rn = 1
), n AS (SELECT *, row_number() OVER w AS i, lead(ts) OVER w AS next_ts FROM r WINDOW w AS (PARTITION BY article_id ORDER BY ts)),
has AS (SELECT article_id, unnest(links) AS target, i, ts, rev_id, next_ts FROM n),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY article_id, target ORDER BY i) AS run FROM has)
SELECT article_id, target, min(ts) AS added_at, arg_min(rev_id, i) AS added_rev, arg_max(struct_pack(t := next_ts), i).t AS removed_at
FROM runs GROUP BY article_id, target, run
