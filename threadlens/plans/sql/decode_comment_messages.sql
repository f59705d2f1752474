-- Every comment message decoded into the eight comment fields; undecodable values give all-null rows.
WITH msg AS (
    SELECT *,
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
             THEN try(decode(value))::JSON END AS j
    FROM comment_messages
)
SELECT
    CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.id')::VARCHAR END AS id,
    CASE json_type(j, '$.parent_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.parent_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.parent_id')::VARCHAR END AS parent_id,
    CASE json_type(j, '$.post_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.post_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.post_id')::VARCHAR END AS post_id,
    CASE json_type(j, '$.author') WHEN 'VARCHAR' THEN json_extract_string(j, '$.author') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.author')::VARCHAR END AS author,
    CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.created_utc')::VARCHAR AS BIGINT) END AS created_utc,
    CASE json_type(j, '$.body') WHEN 'VARCHAR' THEN json_extract_string(j, '$.body') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.body')::VARCHAR END AS body,
    CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score')::VARCHAR AS INTEGER) END AS score,
    CASE json_type(j, '$.subreddit') WHEN 'VARCHAR' THEN json_extract_string(j, '$.subreddit') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.subreddit')::VARCHAR END AS subreddit
FROM msg
