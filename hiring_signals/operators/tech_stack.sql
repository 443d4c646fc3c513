-- Sorted distinct technologies of every bronze row (word boundaries).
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
posts AS (SELECT row_number() OVER () AS rn, id, file_name, text FROM bronze_posts),
stacks AS (
    SELECT p.rn,
        coalesce(list_sort(list_distinct(list(d.standard_name) FILTER (WHERE d.standard_name IS NOT NULL))), []::VARCHAR[]) AS tech_stack
    FROM (SELECT rn, lower(text) AS low FROM posts) p
    LEFT JOIN patterns d ON contains(p.low, d.alias) AND regexp_matches(p.low, d.pattern)
    GROUP BY p.rn
)
SELECT p.id, p.file_name, coalesce(s.tech_stack, []::VARCHAR[]) AS tech_stack
FROM posts p JOIN stacks s USING (rn)
