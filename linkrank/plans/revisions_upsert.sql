-- One row per rev_id: first delivery's columns, first arrival time and delivery count.
SELECT rev_id, article_id, title, ts_text, editor, editor_id, main, first_ingested_at, n_deliveries FROM (
  SELECT *, min(ingested_at) OVER (PARTITION BY rev_id) AS first_ingested_at, count(*) OVER (PARTITION BY rev_id) AS n_deliveries,
         row_number() OVER (PARTITION BY rev_id ORDER BY ingested_at) AS rn FROM revisions) WHERE rn = 1
