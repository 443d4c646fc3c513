-- Comments of the newest hiring thread at 2025-03-05 06:30:00 UTC.
WITH thread AS (
    SELECT objectID FROM stories
    WHERE author = 'hiring_desk' AND starts_with(title, 'Ask HN: Who is hiring?') AND created_at_i <= 1741156200
    ORDER BY created_at_i DESC, TRY_CAST(objectID AS DECIMAL(38, 0)) DESC NULLS LAST, objectID DESC
    LIMIT 1
)
SELECT c.objectID, c.story_id, c.parent_id, c.author, c.text, c.comment_text, c.created_at_i, c.created_at, c.fetched_at, c._tags
FROM comments c JOIN thread t ON CAST(c.story_id AS VARCHAR) = t.objectID
