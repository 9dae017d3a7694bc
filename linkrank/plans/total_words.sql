-- Tokens, lines and lines without tokens.
SELECT coalesce(sum(len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+'))), 0)::BIGINT AS n_words, count(*) AS n_lines,
       coalesce(sum(CASE WHEN len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) = 0 THEN 1 ELSE 0 END), 0)::BIGINT AS n_empty FROM text_lines
