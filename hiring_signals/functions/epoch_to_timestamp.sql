-- Epoch seconds to a UTC timestamp; null or 0 gives null.
SELECT objectID, created_at_i, to_timestamp(nullif(created_at_i, 0)) AS created_at_ts
FROM comments
