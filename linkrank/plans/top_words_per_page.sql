-- The ten most frequent words of every page.
WITH c AS (SELECT article_id, word, count(*) AS n FROM (SELECT article_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY article_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY n DESC, word) AS position FROM c)
SELECT article_id, position::INTEGER AS position, word, n FROM r WHERE position <= 10
