-- Every post message decoded into the nine post fields; undecodable values give all-null rows.
WITH msg AS (
    SELECT *,
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
             THEN try(decode(value))::JSON END AS j
    FROM post_messages
)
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
FROM msg
