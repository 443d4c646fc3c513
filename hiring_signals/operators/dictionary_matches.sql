-- (post, technology) pairs of the deduplicated posts.
WITH dictionary AS (
    SELECT lower(name_stack) AS alias, min(standard_name) AS standard_name
    FROM tech_aliases
    WHERE standard_name IS NOT NULL
    GROUP BY lower(name_stack)
    HAVING min(standard_name) = max(standard_name)
),
patterns AS (
    SELECT alias, standard_name,
        CASE WHEN regexp_matches(left(alias, 1), '^[\pL\pN_]') THEN '(^|[^\pL\pN_])' ELSE '[\pL\pN_]' END
        || regexp_escape(alias)
        || CASE WHEN regexp_matches(right(alias, 1), '^[\pL\pN_]') THEN '([^\pL\pN_]|$)' ELSE '[\pL\pN_]' END AS pattern
    FROM dictionary
    WHERE alias <> ''
),
by_id AS (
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
SELECT DISTINCT p.id, d.standard_name
FROM (SELECT id, lower(text) AS low FROM by_text) p
JOIN patterns d ON contains(p.low, d.alias) AND regexp_matches(p.low, d.pattern)
