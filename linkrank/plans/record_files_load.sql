-- Every record of every body: split from the start, empties left out, leading line feeds of dump records removed.
WITH dump AS (SELECT chunk_id, ltrim(unnest(string_split(body, chr(10) || chr(10))), chr(10)) AS record FROM dump_chunks),
tagged AS (SELECT blob_id, unnest(string_split(body, chr(9) || chr(9) || chr(9))) AS record FROM tagged_blobs)
SELECT 'dump' AS source, chunk_id AS file_id, record FROM dump WHERE record <> ''
UNION ALL
SELECT 'tagged', blob_id, record FROM tagged WHERE record <> ''
