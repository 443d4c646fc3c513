-- The requested day stamped on that day's bronze rows.
SELECT id, file_name, DATE '2025-03-03' AS run_date
FROM bronze_posts
WHERE starts_with(file_name, 'jobs_2025-03-03')
