-- One row per post id, the earliest delivery.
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
SELECT id, author, text, created_at, run_date FROM by_id
