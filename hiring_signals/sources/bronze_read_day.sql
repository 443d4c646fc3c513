-- One day's bronze rows, chosen by the batch file name.
SELECT id, author, text, created_at, file_name
FROM bronze_posts
WHERE starts_with(file_name, 'jobs_2025-03-03')
