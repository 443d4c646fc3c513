-- The newest hiring thread created at or before 2025-03-05 06:30:00 UTC (epoch 1741156200).
SELECT objectID, title, created_at_i
FROM stories
WHERE author = 'hiring_desk' AND starts_with(title, 'Ask HN: Who is hiring?') AND created_at_i <= 1741156200
ORDER BY created_at_i DESC, TRY_CAST(objectID AS DECIMAL(38, 0)) DESC NULLS LAST, objectID DESC
LIMIT 1
