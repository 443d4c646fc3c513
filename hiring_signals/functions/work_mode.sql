-- Work mode of every bronze row by substring tests.
SELECT id, file_name, CASE
        WHEN text IS NULL THEN 'Not Mentioned'
        WHEN contains(lower(text), 'on-site') OR contains(lower(text), 'onsite') OR contains(lower(text), 'in-office') OR contains(lower(text), 'in office') OR contains(lower(text), 'in-person') THEN 'Onsite'
        WHEN contains(lower(text), 'hybrid') THEN 'Hybrid'
        WHEN contains(lower(text), 'remote') OR contains(lower(text), 'anywhere') OR contains(lower(text), 'wfh') THEN 'Remote'
        ELSE 'Not Mentioned'
    END AS location
FROM bronze_posts
