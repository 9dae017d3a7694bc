-- The 100 most frequent words.
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS position, word, n FROM c ORDER BY n DESC, word LIMIT 100
