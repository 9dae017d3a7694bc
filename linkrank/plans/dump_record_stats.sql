-- Chunks, records, non-empty lines and record bytes of the dump.
WITH r AS (SELECT chunk_id, regexp_replace(unnest(string_split(body, chr(10) || chr(10))), '^\n+', '') AS record FROM dump_chunks),
rr AS (SELECT * FROM r WHERE record <> ''),
l AS (SELECT unnest(string_split(record, chr(10))) AS line FROM rr)
SELECT (SELECT count(*) FROM dump_chunks) AS n_chunks, (SELECT count(*) FROM rr) AS n_records,
       (SELECT count(*) FROM l WHERE line <> '') AS n_lines, (SELECT sum(octet_length(encode(record)))::BIGINT FROM rr) AS n_bytes
