-- Silver posts per work mode.
WITH by_id AS (
    SELECT id, author, text, created_at, TRY_CAST(regexp_extract(file_name, 'jobs_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS run_date
    FROM bronze_posts
    WHERE text IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY created_at ASC NULLS LAST, text ASC, author ASC NULLS LAST, run_date ASC NULLS LAST) = 1
),
by_text AS (
    SELECT id, author, text, created_at, run_date, sha256(text) AS comment_key
    FROM by_id
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY created_at ASC NULLS LAST, id ASC, run_date ASC NULLS LAST) = 1
)
SELECT CASE
        WHEN text IS NULL THEN 'Not Mentioned'
        WHEN contains(lower(text), 'on-site') OR contains(lower(text), 'onsite') OR contains(lower(text), 'in-office') OR contains(lower(text), 'in office') OR contains(lower(text), 'in-person') THEN 'Onsite'
        WHEN contains(lower(text), 'hybrid') THEN 'Hybrid'
        WHEN contains(lower(text), 'remote') OR contains(lower(text), 'anywhere') OR contains(lower(text), 'wfh') THEN 'Remote'
        ELSE 'Not Mentioned'
    END AS location, count(*) AS count
FROM by_text
GROUP BY 1
