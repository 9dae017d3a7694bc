-- Records, non-empty lines and record bytes of the tab-separated input.
WITH r AS (SELECT blob_id, unnest(string_split(body, chr(9) || chr(9) || chr(9))) AS record FROM tagged_blobs),
rr AS (SELECT * FROM r WHERE record <> ''),
l AS (SELECT unnest(string_split(record, chr(10))) AS line FROM rr)
SELECT (SELECT count(*) FROM rr) AS n_records, (SELECT count(*) FROM l WHERE line <> '') AS n_lines,
       (SELECT sum(octet_length(encode(record)))::BIGINT FROM rr) AS n_bytes
