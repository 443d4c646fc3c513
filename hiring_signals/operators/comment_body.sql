-- The raw body: text unless null or empty, else comment_text; rows with neither are dropped.
SELECT objectID, fetched_at, coalesce(nullif(text, ''), nullif(comment_text, '')) AS body
FROM comments
WHERE coalesce(nullif(text, ''), nullif(comment_text, '')) IS NOT NULL
