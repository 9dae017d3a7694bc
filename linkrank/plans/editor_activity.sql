-- Distinct revisions and articles per editor.
SELECT editor, count(DISTINCT rev_id) AS n_revisions, count(DISTINCT article_id) AS n_articles,
       bool_and(editor_id IS NULL) AS anonymous
FROM revisions WHERE editor IS NOT NULL GROUP BY editor
