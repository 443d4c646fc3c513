-- Comments whose parent is the thread itself.
SELECT objectID, story_id, parent_id, author, created_at_i, fetched_at
FROM comments
WHERE CAST(parent_id AS VARCHAR) = CAST(story_id AS VARCHAR)
