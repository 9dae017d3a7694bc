-- Lines per leading tag over all dump records.
WITH r AS (SELECT chunk_id, regexp_replace(unnest(string_split(body, chr(10) || chr(10))), '^\n+', '') AS record FROM dump_chunks),
rr AS (SELECT * FROM r WHERE record <> ''),
l AS (SELECT unnest(string_split(record, chr(10))) AS line FROM rr)
SELECT split_part(line, ' ', 1) AS key, count(*) AS n FROM l WHERE line <> '' GROUP BY 1
