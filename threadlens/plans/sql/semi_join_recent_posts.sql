-- The normalised comments whose post was created at or after the look-back cutoff.
WITH posts AS (
    SELECT id, coalesce(author, 'None') AS author, CAST(trunc(created_utc) AS BIGINT) AS created_utc,
        title, selftext, score, num_comments, permalink, subreddit.display_name AS subreddit
    FROM raw_posts
),
comments AS (
    SELECT id, parent_id,
        CASE WHEN link_id IS NULL THEN NULL ELSE regexp_extract(link_id, '([^_]*)$', 1) END AS post_id,
        coalesce(author, 'None') AS author, CAST(trunc(created_utc) AS BIGINT) AS created_utc,
        body, score, subreddit.display_name AS subreddit
    FROM raw_comments
)
SELECT * FROM comments c
WHERE c.post_id IN (SELECT id FROM posts WHERE created_utc >= 1730419200)
