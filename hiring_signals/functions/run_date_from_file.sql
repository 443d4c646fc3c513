-- Date after 'jobs_' in each distinct batch file name.
SELECT DISTINCT file_name, TRY_CAST(regexp_extract(file_name, 'jobs_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS run_date
FROM bronze_posts
