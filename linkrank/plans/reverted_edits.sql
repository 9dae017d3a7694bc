-- Revisions whose links equal those of an earlier one of the article, but not of the one just before.
WITH  v AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM revisions
), r AS (
  SELECT article_id, rev_id, ts, editor, list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(main, ''), '[ \t]+'),
                   lambda x: x <> '' AND x <> 'MAIN' AND x <> title))) AS links
  FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY ingested_at) AS rn FROM v WHERE ts IS NOT NULL) WHERE rn = 1
), n AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ts, rev_id) AS i FROM r),
back AS (
  SELECT a.article_id, a.rev_id, a.ts, a.editor, a.i, max(b.i) AS j
  FROM n a JOIN n b ON a.article_id = b.article_id AND a.links = b.links AND b.i < a.i GROUP BY ALL
)
SELECT k.article_id, k.rev_id, k.ts, k.editor, n.rev_id AS restored_rev, k.i - k.j - 1 AS n_undone
FROM back k JOIN n ON n.article_id = k.article_id AND n.i = k.j WHERE k.i - k.j > 1
