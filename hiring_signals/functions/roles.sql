-- Job titles from the pipe-separated header of every bronze row.
SELECT id, file_name, CASE
        WHEN text IS NULL OR text = '' OR NOT contains(split_part(text, chr(10), 1), '|') THEN []::VARCHAR[]
        ELSE list_filter(list_transform(list_filter(list_slice(string_split(split_part(text, chr(10), 1), '|'), 2, 1000000000), lambda f: NOT starts_with(regexp_replace(f, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'http') AND regexp_matches(lower(f), '(^|[^\pL\pN_])(engineers|engineer|swe|manager|lead|developers|developer|architect|devrel|senior|staff|product)([^\pL\pN_]|$)')), lambda f: regexp_replace(split_part(f, ' - ', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda f: f <> '')
    END AS roles
FROM bronze_posts
