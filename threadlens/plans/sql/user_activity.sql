-- Per user: posts, comments, replies sent and received, first and last time seen.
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
edge_msg AS (
    SELECT *,
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
             THEN try(decode(value))::JSON END AS j
    FROM interaction_messages
),
edges AS (
    SELECT
    CASE json_type(j, '$.src') WHEN 'VARCHAR' THEN json_extract_string(j, '$.src') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.src')::VARCHAR END AS src,
    CASE json_type(j, '$.dst') WHEN 'VARCHAR' THEN json_extract_string(j, '$.dst') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.dst')::VARCHAR END AS dst,
    CASE WHEN json_type(j, '$.weight') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.weight')::VARCHAR AS INTEGER) END AS weight,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.ts')::VARCHAR AS BIGINT) END AS ts,
    CASE json_type(j, '$.post_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.post_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.post_id')::VARCHAR END AS post_id
    FROM edge_msg
),
good AS (SELECT * FROM edges WHERE dst IS NOT NULL AND dst <> '' AND dst <> 'None'),
seen AS (
    SELECT author AS "user", 1 AS p, 0 AS c, 0 AS s, 0 AS r, created_utc AS t FROM posts
    UNION ALL SELECT author, 0, 1, 0, 0, created_utc FROM comments
    UNION ALL SELECT src, 0, 0, 1, 0, ts FROM good
    UNION ALL SELECT dst, 0, 0, 0, 1, ts FROM good
)
SELECT "user", sum(p)::BIGINT AS posts, sum(c)::BIGINT AS comments,
    sum(s)::BIGINT AS replies_sent, sum(r)::BIGINT AS replies_received,
    min(t)::BIGINT AS first_seen, max(t)::BIGINT AS last_seen
FROM seen
WHERE "user" IS NOT NULL AND "user" <> 'None'
GROUP BY "user"
