-- One row per token with its 1-based position in the line.
SELECT line_id, (generate_subscripts(w, 1))::INTEGER AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS w FROM text_lines)
