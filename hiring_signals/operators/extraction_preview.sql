-- The 50 silver posts with the smallest ids, with their extracted fields.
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
),
stacks AS (
    SELECT p.comment_key,
        coalesce(list_sort(list_distinct(list(d.standard_name) FILTER (WHERE d.standard_name IS NOT NULL))), []::VARCHAR[]) AS tech_stack
    FROM (SELECT comment_key, lower(text) AS low FROM by_text) p
    LEFT JOIN patterns d ON contains(p.low, d.alias) AND regexp_matches(p.low, d.pattern)
    GROUP BY p.comment_key
),
silver AS (
    SELECT b.*, CASE
        WHEN b.text IS NULL THEN 'Unknown'
        WHEN contains(b.text, '|') THEN CASE WHEN contains(regexp_replace(split_part(b.text, '|', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(') THEN regexp_replace(split_part(regexp_replace(split_part(b.text, '|', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE regexp_replace(split_part(b.text, '|', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END
        WHEN contains(b.text, '—') OR contains(b.text, ' - ') THEN CASE WHEN contains(regexp_replace(CASE WHEN contains(b.text, '—') THEN split_part(b.text, '—', 1) ELSE split_part(b.text, ' - ', 1) END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(') THEN regexp_replace(split_part(regexp_replace(CASE WHEN contains(b.text, '—') THEN split_part(b.text, '—', 1) ELSE split_part(b.text, ' - ', 1) END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE regexp_replace(CASE WHEN contains(b.text, '—') THEN split_part(b.text, '—', 1) ELSE split_part(b.text, ' - ', 1) END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END
        WHEN starts_with(lower(b.text), 'at ') THEN regexp_replace(substr(lower(b.text), 4), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
        WHEN len(list_filter(string_split_regex(split_part(b.text, chr(10), 1), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> '')) > 0 THEN '[UNKNOWN]' || array_to_string(list_slice(list_filter(string_split_regex(split_part(b.text, chr(10), 1), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> ''), 1, 2), ' ')
        ELSE 'Unknown'
    END AS company, CASE
        WHEN b.text IS NULL THEN 'Not Mentioned'
        WHEN contains(lower(b.text), 'on-site') OR contains(lower(b.text), 'onsite') OR contains(lower(b.text), 'in-office') OR contains(lower(b.text), 'in office') OR contains(lower(b.text), 'in-person') THEN 'Onsite'
        WHEN contains(lower(b.text), 'hybrid') THEN 'Hybrid'
        WHEN contains(lower(b.text), 'remote') OR contains(lower(b.text), 'anywhere') OR contains(lower(b.text), 'wfh') THEN 'Remote'
        ELSE 'Not Mentioned'
    END AS location, CASE
        WHEN b.text IS NULL OR b.text = '' OR NOT contains(split_part(b.text, chr(10), 1), '|') THEN []::VARCHAR[]
        ELSE list_filter(list_transform(list_filter(list_slice(string_split(split_part(b.text, chr(10), 1), '|'), 2, 1000000000), lambda f: NOT starts_with(regexp_replace(f, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'http') AND regexp_matches(lower(f), '(^|[^\pL\pN_])(engineers|engineer|swe|manager|lead|developers|developer|architect|devrel|senior|staff|product)([^\pL\pN_]|$)')), lambda f: regexp_replace(split_part(f, ' - ', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda f: f <> '')
    END AS roles, s.tech_stack
    FROM by_text b JOIN stacks s USING (comment_key)
),
gold AS (
    SELECT run_date, id AS job_id, company, location, CASE WHEN len(roles) = 0 THEN NULL ELSE CASE
            WHEN contains(lower(array_to_string(roles, ' ')), 'principal') THEN 'Principal'
            WHEN contains(lower(array_to_string(roles, ' ')), 'staff') THEN 'Staff'
            WHEN contains(lower(array_to_string(roles, ' ')), 'lead') THEN 'Lead'
            WHEN contains(lower(array_to_string(roles, ' ')), 'manager') THEN 'Manager'
            WHEN contains(lower(array_to_string(roles, ' ')), 'senior') OR contains(lower(array_to_string(roles, ' ')), 'sr') THEN 'Senior'
            WHEN contains(lower(array_to_string(roles, ' ')), 'junior') OR contains(lower(array_to_string(roles, ' ')), 'jr') THEN 'Junior'
            WHEN contains(lower(array_to_string(roles, ' ')), 'intern') THEN 'Intern'
            ELSE 'Mid' END
    END AS seniority, lower(text) AS description,
        unnest(roles) AS role, unnest(tech_stack) AS tech
    FROM silver
)
SELECT id, company, location, roles, CASE WHEN len(roles) = 0 THEN NULL ELSE CASE
            WHEN contains(lower(array_to_string(roles, ' ')), 'principal') THEN 'Principal'
            WHEN contains(lower(array_to_string(roles, ' ')), 'staff') THEN 'Staff'
            WHEN contains(lower(array_to_string(roles, ' ')), 'lead') THEN 'Lead'
            WHEN contains(lower(array_to_string(roles, ' ')), 'manager') THEN 'Manager'
            WHEN contains(lower(array_to_string(roles, ' ')), 'senior') OR contains(lower(array_to_string(roles, ' ')), 'sr') THEN 'Senior'
            WHEN contains(lower(array_to_string(roles, ' ')), 'junior') OR contains(lower(array_to_string(roles, ' ')), 'jr') THEN 'Junior'
            WHEN contains(lower(array_to_string(roles, ' ')), 'intern') THEN 'Intern'
            ELSE 'Mid' END
    END AS seniority, text FROM silver ORDER BY id LIMIT 50
