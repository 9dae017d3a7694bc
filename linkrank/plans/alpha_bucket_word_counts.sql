-- Token frequencies with the alphabetical bucket of each word (four buckets).
SELECT word, count(*) AS n, CASE WHEN regexp_full_match(lower(left(word, 1)), '[a-z]') THEN floor(2 * (ascii(lower(left(word, 1))) - 97) / 25)::INTEGER ELSE 3 END AS bucket
FROM (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word
