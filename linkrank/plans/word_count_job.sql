-- Whitespace-token frequencies over all text lines.
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word
