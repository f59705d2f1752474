-- The normalised posts of the two report forums.
WITH posts AS (
    SELECT id, coalesce(author, 'None') AS author, CAST(trunc(created_utc) AS BIGINT) AS created_utc,
        title, selftext, score, num_comments, permalink, subreddit.display_name AS subreddit
    FROM raw_posts
)
SELECT * FROM posts WHERE subreddit IN ('meridian', 'saltmarsh')
