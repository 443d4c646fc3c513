-- Midnight UTC on the first day of each checkpoint's saved_at month.
SELECT thread_id, saved_at, date_trunc('month', saved_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month_start
FROM checkpoints
