-- Messages of the three logs whose value is not a JSON object, with the reason.
SELECT topic, "partition", "offset", try(decode(key)) AS key,
        CASE WHEN value IS NULL THEN 'null'
             WHEN octet_length(value) = 0 THEN 'empty'
             WHEN NOT coalesce(json_valid(try(decode(value))), false) THEN 'malformed'
             ELSE 'not_object' END AS reason
    FROM post_messages
    WHERE CASE WHEN coalesce(json_valid(try(decode(value))), false)
               THEN json_type(try(decode(value))) <> 'OBJECT' ELSE true END
UNION ALL
SELECT topic, "partition", "offset", try(decode(key)) AS key,
        CASE WHEN value IS NULL THEN 'null'
             WHEN octet_length(value) = 0 THEN 'empty'
             WHEN NOT coalesce(json_valid(try(decode(value))), false) THEN 'malformed'
             ELSE 'not_object' END AS reason
    FROM comment_messages
    WHERE CASE WHEN coalesce(json_valid(try(decode(value))), false)
               THEN json_type(try(decode(value))) <> 'OBJECT' ELSE true END
UNION ALL
SELECT topic, "partition", "offset", try(decode(key)) AS key,
        CASE WHEN value IS NULL THEN 'null'
             WHEN octet_length(value) = 0 THEN 'empty'
             WHEN NOT coalesce(json_valid(try(decode(value))), false) THEN 'malformed'
             ELSE 'not_object' END AS reason
    FROM interaction_messages
    WHERE CASE WHEN coalesce(json_valid(try(decode(value))), false)
               THEN json_type(try(decode(value))) <> 'OBJECT' ELSE true END
