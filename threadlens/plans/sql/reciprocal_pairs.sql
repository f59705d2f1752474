-- Pairs of users who reply to each other, with the weight in each direction.
WITH edge_msg AS (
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
graph AS (
    SELECT src, dst, sum(weight)::BIGINT AS weight
    FROM edges
    WHERE dst IS NOT NULL AND dst <> '' AND dst <> 'None' AND src IS NOT NULL AND src <> 'None' AND src <> dst AND weight IS NOT NULL
    GROUP BY src, dst
)
SELECT a.src AS user_a, a.dst AS user_b, a.weight AS weight_ab, b.weight AS weight_ba
FROM graph a JOIN graph b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
