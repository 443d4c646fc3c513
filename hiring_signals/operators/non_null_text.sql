-- Bronze rows with a text; empty texts stay.
SELECT id, author, text, created_at, file_name
FROM bronze_posts
WHERE text IS NOT NULL
