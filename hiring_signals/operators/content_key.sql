-- SHA-256 of each non-null text.
SELECT id, file_name, sha256(text) AS comment_key
FROM bronze_posts
WHERE text IS NOT NULL
