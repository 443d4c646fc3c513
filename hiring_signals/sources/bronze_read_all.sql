-- Every bronze row with its batch file name.
SELECT id, author, text, created_at, file_name
FROM bronze_posts
