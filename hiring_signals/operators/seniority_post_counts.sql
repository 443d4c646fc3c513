-- Silver posts per seniority level.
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
),
r AS (SELECT CASE
        WHEN text IS NULL OR text = '' OR NOT contains(split_part(text, chr(10), 1), '|') THEN []::VARCHAR[]
        ELSE list_filter(list_transform(list_filter(list_slice(string_split(split_part(text, chr(10), 1), '|'), 2, 1000000000), lambda f: NOT starts_with(regexp_replace(f, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'http') AND regexp_matches(lower(f), '(^|[^\pL\pN_])(engineers|engineer|swe|manager|lead|developers|developer|architect|devrel|senior|staff|product)([^\pL\pN_]|$)')), lambda f: regexp_replace(split_part(f, ' - ', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda f: f <> '')
    END AS roles FROM by_text),
counts AS (SELECT CASE WHEN len(roles) = 0 THEN NULL ELSE CASE
            WHEN contains(lower(array_to_string(roles, ' ')), 'principal') THEN 'Principal'
            WHEN contains(lower(array_to_string(roles, ' ')), 'staff') THEN 'Staff'
            WHEN contains(lower(array_to_string(roles, ' ')), 'lead') THEN 'Lead'
            WHEN contains(lower(array_to_string(roles, ' ')), 'manager') THEN 'Manager'
            WHEN contains(lower(array_to_string(roles, ' ')), 'senior') OR contains(lower(array_to_string(roles, ' ')), 'sr') THEN 'Senior'
            WHEN contains(lower(array_to_string(roles, ' ')), 'junior') OR contains(lower(array_to_string(roles, ' ')), 'jr') THEN 'Junior'
            WHEN contains(lower(array_to_string(roles, ' ')), 'intern') THEN 'Intern'
            ELSE 'Mid' END
    END AS seniority, count(*) AS posts FROM r GROUP BY 1)
SELECT seniority, posts, CAST(row_number() OVER (ORDER BY posts DESC, seniority ASC) AS INTEGER) AS rank
FROM counts
WHERE seniority IS NOT NULL
