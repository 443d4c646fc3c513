-- original_id and lower-cased text.
SELECT id, id AS original_id, text, lower(text) AS text_clean
FROM bronze_posts
WHERE text IS NOT NULL
