-- Messages, JSON-object messages and distinct keys per message log.
SELECT 'posts' AS kind, count(*)::BIGINT AS messages,
        count(*) FILTER (WHERE CASE WHEN coalesce(json_valid(try(decode(value))), false)
                                THEN json_type(try(decode(value))) = 'OBJECT' END)::BIGINT AS decoded,
        count(DISTINCT key)::BIGINT AS distinct_keys
    FROM post_messages
UNION ALL
SELECT 'comments' AS kind, count(*)::BIGINT AS messages,
        count(*) FILTER (WHERE CASE WHEN coalesce(json_valid(try(decode(value))), false)
                                THEN json_type(try(decode(value))) = 'OBJECT' END)::BIGINT AS decoded,
        count(DISTINCT key)::BIGINT AS distinct_keys
    FROM comment_messages
UNION ALL
SELECT 'interactions' AS kind, count(*)::BIGINT AS messages,
        count(*) FILTER (WHERE CASE WHEN coalesce(json_valid(try(decode(value))), false)
                                THEN json_type(try(decode(value))) = 'OBJECT' END)::BIGINT AS decoded,
        count(DISTINCT key)::BIGINT AS distinct_keys
    FROM interaction_messages
