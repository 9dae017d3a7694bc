-- Token frequencies per page.
SELECT article_id, word, count(*) AS n FROM (SELECT article_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY article_id, word
