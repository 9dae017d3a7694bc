-- One row per distinct valid revision of the dump: the copy in the smallest chunk, earliest in it.
WITH pieces AS (
  SELECT chunk_id, list_filter(list_transform(string_split(body, chr(10) || chr(10)), lambda p: regexp_replace(p, '^\n+', '')), lambda p: p <> '') AS recs FROM dump_chunks
), rr AS (SELECT chunk_id, generate_subscripts(recs, 1) AS record_no, unnest(recs) AS record FROM pieces), f AS (
  SELECT *, string_split(record, chr(10)) AS lines, string_split(string_split(record, chr(10))[1], ' ') AS head FROM rr
), typed AS (
  SELECT *, len(lines) AS n_lines,
         CASE WHEN regexp_full_match(coalesce(head[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(head[2] AS BIGINT) END AS article_id,
         CASE WHEN regexp_full_match(coalesce(head[3], ''), '[+-]?[0-9]+') THEN TRY_CAST(head[3] AS BIGINT) END AS rev_id,
         head[4] AS title, head[5] AS ts_text, lines[4] AS main
  FROM f
), parsed AS (
  SELECT *, CASE WHEN length(ts_text) = 20
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
         CASE WHEN n_lines < 4 THEN 'short'
              WHEN article_id IS NULL OR rev_id IS NULL THEN 'bad_id'
              WHEN title IS NULL OR title = '' THEN 'no_title' END AS early
  FROM typed
)
SELECT rev_id, article_id, title, ts, main FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY chunk_id, record_no) AS rn FROM parsed WHERE early IS NULL AND ts IS NOT NULL) WHERE rn = 1
