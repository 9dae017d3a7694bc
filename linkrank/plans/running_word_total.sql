-- Tokens per line and their running total in line_id order.
SELECT line_id, len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+'))::BIGINT AS n_words,
       (sum(len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+'))) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_words
FROM text_lines
