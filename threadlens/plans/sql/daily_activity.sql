-- Posts, comments and distinct active authors per forum and UTC day.
WITH post_msg AS (
    SELECT *,
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
             THEN try(decode(value))::JSON END AS j
    FROM post_messages
),
posts AS (
    SELECT
    CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.id')::VARCHAR END AS id,
    CASE json_type(j, '$.author') WHEN 'VARCHAR' THEN json_extract_string(j, '$.author') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.author')::VARCHAR END AS author,
    CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.created_utc')::VARCHAR AS BIGINT) END AS created_utc,
    CASE json_type(j, '$.title') WHEN 'VARCHAR' THEN json_extract_string(j, '$.title') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.title')::VARCHAR END AS title,
    CASE json_type(j, '$.selftext') WHEN 'VARCHAR' THEN json_extract_string(j, '$.selftext') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.selftext')::VARCHAR END AS selftext,
    CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score')::VARCHAR AS INTEGER) END AS score,
    CASE WHEN json_type(j, '$.num_comments') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.num_comments')::VARCHAR AS INTEGER) END AS num_comments,
    CASE json_type(j, '$.permalink') WHEN 'VARCHAR' THEN json_extract_string(j, '$.permalink') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.permalink')::VARCHAR END AS permalink,
    CASE json_type(j, '$.subreddit') WHEN 'VARCHAR' THEN json_extract_string(j, '$.subreddit') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.subreddit')::VARCHAR END AS subreddit
    FROM post_msg
),
comment_msg AS (
    SELECT *,
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
             THEN try(decode(value))::JSON END AS j
    FROM comment_messages
),
comments AS (
    SELECT
    CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.id')::VARCHAR END AS id,
    CASE json_type(j, '$.parent_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.parent_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.parent_id')::VARCHAR END AS parent_id,
    CASE json_type(j, '$.post_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.post_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.post_id')::VARCHAR END AS post_id,
    CASE json_type(j, '$.author') WHEN 'VARCHAR' THEN json_extract_string(j, '$.author') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.author')::VARCHAR END AS author,
    CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.created_utc')::VARCHAR AS BIGINT) END AS created_utc,
    CASE json_type(j, '$.body') WHEN 'VARCHAR' THEN json_extract_string(j, '$.body') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.body')::VARCHAR END AS body,
    CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score')::VARCHAR AS INTEGER) END AS score,
    CASE json_type(j, '$.subreddit') WHEN 'VARCHAR' THEN json_extract_string(j, '$.subreddit') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.subreddit')::VARCHAR END AS subreddit
    FROM comment_msg
),
records AS (
    SELECT subreddit, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, 'post' AS kind, author FROM posts
    WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
    UNION ALL
    SELECT subreddit, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, 'comment' AS kind, author FROM comments
    WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
)
SELECT subreddit, day,
    count(*) FILTER (WHERE kind = 'post')::BIGINT AS posts,
    count(*) FILTER (WHERE kind = 'comment')::BIGINT AS comments,
    count(DISTINCT author) FILTER (WHERE author <> 'None')::BIGINT AS authors
FROM records
GROUP BY subreddit, day
