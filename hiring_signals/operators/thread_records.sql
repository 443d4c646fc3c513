-- Hiring threads as records with the forum's name and item address.
SELECT 'hackernews' AS source, title, created_at AS date, 'https://news.ycombinator.com/item?id=' || objectID AS url, objectID
FROM stories
WHERE author = 'hiring_desk' AND starts_with(title, 'Ask HN: Who is hiring?')
