-- Leading key of every non-empty line of every tab-separated record.
WITH pieces AS (
  SELECT blob_id, list_filter(string_split(body, chr(9) || chr(9) || chr(9)), lambda p: p <> '') AS recs FROM tagged_blobs
), r AS (SELECT blob_id, generate_subscripts(recs, 1) AS record_no, unnest(recs) AS record FROM pieces),
l AS (SELECT blob_id, record_no, list_filter(string_split(record, chr(10)), lambda x: x <> '') AS ls FROM r)
SELECT blob_id, record_no::INTEGER AS record_no, (generate_subscripts(ls, 1))::INTEGER AS line_no, split_part(unnest(ls), ' ', 1) AS key FROM l
