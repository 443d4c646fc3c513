-- Second-resolution batch names of the distinct fetch times, in UTC.
SELECT DISTINCT fetched_at, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M-%S') AS batch
FROM comments
