-- Raw fetched posts flattened into the nine post fields.
SELECT id, coalesce(author, 'None') AS author, CAST(trunc(created_utc) AS BIGINT) AS created_utc,
        title, selftext, score, num_comments, permalink, subreddit.display_name AS subreddit
    FROM raw_posts
