-- The newest ten thousand normalised posts of all forums.
WITH posts AS (
    SELECT id, coalesce(author, 'None') AS author, CAST(trunc(created_utc) AS BIGINT) AS created_utc,
        title, selftext, score, num_comments, permalink, subreddit.display_name AS subreddit
    FROM raw_posts
)
SELECT * FROM posts
ORDER BY created_utc DESC NULLS LAST, id ASC NULLS FIRST, score DESC NULLS LAST, num_comments DESC NULLS LAST
LIMIT 10000
