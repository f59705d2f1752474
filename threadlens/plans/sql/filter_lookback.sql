-- The normalised comments created at or after the look-back cutoff.
WITH comments AS (
    SELECT id, parent_id,
        CASE WHEN link_id IS NULL THEN NULL ELSE regexp_extract(link_id, '([^_]*)$', 1) END AS post_id,
        coalesce(author, 'None') AS author, CAST(trunc(created_utc) AS BIGINT) AS created_utc,
        body, score, subreddit.display_name AS subreddit
    FROM raw_comments
)
SELECT * FROM comments WHERE created_utc >= 1730419200
