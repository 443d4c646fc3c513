-- Stories by the hiring account whose title starts with the hiring-thread prefix.
SELECT objectID, title, author, created_at_i
FROM stories
WHERE author = 'hiring_desk' AND starts_with(title, 'Ask HN: Who is hiring?')
