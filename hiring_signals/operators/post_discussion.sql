-- Replies to each job post at any depth, found by walking down from the posts.
WITH RECURSIVE latest AS (
  SELECT objectID, story_id, parent_id, author
  FROM comments
  QUALIFY row_number() OVER (
    PARTITION BY objectID
    ORDER BY fetched_at DESC, text DESC NULLS LAST, comment_text DESC NULLS LAST, parent_id DESC NULLS LAST,
             created_at_i DESC NULLS LAST, author DESC NULLS LAST, story_id DESC NULLS LAST
  ) = 1
),
posts AS (
  SELECT objectID AS post_id, CAST(story_id AS VARCHAR) AS thread_id, author AS poster
  FROM latest
  WHERE parent_id = story_id
    AND CAST(story_id AS VARCHAR) IN (
      SELECT objectID FROM stories WHERE author = 'hiring_desk' AND starts_with(title, 'Ask HN: Who is hiring?')
    )
),
below AS (
  SELECT post_id, post_id AS objectID, CAST(NULL AS VARCHAR) AS author, 0 AS steps FROM posts
  UNION ALL
  SELECT below.post_id, latest.objectID, latest.author, below.steps + 1
  FROM below JOIN latest ON CAST(latest.parent_id AS VARCHAR) = below.objectID
  WHERE latest.parent_id IS DISTINCT FROM latest.story_id
)
SELECT post_id, thread_id,
       count(*) - 1 AS replies,
       max(steps) AS depth,
       count(*) FILTER (WHERE steps > 0 AND below.author = poster) AS answers,
       count(DISTINCT below.author) FILTER (WHERE steps > 0 AND below.author IS DISTINCT FROM poster) AS people
FROM posts JOIN below USING (post_id)
GROUP BY post_id, thread_id
