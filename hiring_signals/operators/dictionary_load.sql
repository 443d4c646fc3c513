-- Lower-cased aliases naming exactly one technology.
WITH dictionary AS (
    SELECT lower(name_stack) AS alias, min(standard_name) AS standard_name
    FROM tech_aliases
    WHERE standard_name IS NOT NULL
    GROUP BY lower(name_stack)
    HAVING min(standard_name) = max(standard_name)
)
SELECT alias, standard_name FROM dictionary
