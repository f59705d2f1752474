-- Every interaction message decoded into a reply edge; undecodable values give all-null rows.
WITH msg AS (
    SELECT *,
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
             THEN try(decode(value))::JSON END AS j
    FROM interaction_messages
)
SELECT
    CASE json_type(j, '$.src') WHEN 'VARCHAR' THEN json_extract_string(j, '$.src') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.src')::VARCHAR END AS src,
    CASE json_type(j, '$.dst') WHEN 'VARCHAR' THEN json_extract_string(j, '$.dst') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.dst')::VARCHAR END AS dst,
    CASE WHEN json_type(j, '$.weight') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.weight')::VARCHAR AS INTEGER) END AS weight,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.ts')::VARCHAR AS BIGINT) END AS ts,
    CASE json_type(j, '$.post_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.post_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.post_id')::VARCHAR END AS post_id
FROM msg
