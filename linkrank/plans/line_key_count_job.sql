-- Lines per leading key over the tab-separated records, with the alphabetical bucket of the key.
WITH pieces AS (
  SELECT list_filter(string_split(body, chr(9) || chr(9) || chr(9)), lambda p: p <> '') AS recs FROM tagged_blobs
), r AS (SELECT unnest(recs) AS record FROM pieces),
l AS (SELECT unnest(list_filter(string_split(record, chr(10)), lambda x: x <> '')) AS line FROM r),
k AS (SELECT split_part(line, ' ', 1) AS key FROM l)
SELECT key, count(*) AS n, CASE WHEN regexp_full_match(lower(left(key, 1)), '[a-z]') THEN floor(2 * (ascii(lower(left(key, 1))) - 97) / 25)::INTEGER ELSE 3 END AS bucket FROM k GROUP BY key
