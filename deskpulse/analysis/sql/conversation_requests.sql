-- The staged conversations with the author of their first customer message.
SELECT *
FROM stg_conversations
LEFT JOIN (
    SELECT DISTINCT ON (conversation_id) conversation_id, author_id AS user_id
    FROM stg_parts
    WHERE is_message AND is_customer AND author_id IS NOT NULL AND created_at IS NOT NULL
    ORDER BY conversation_id, created_at, part_id NULLS FIRST
) USING (conversation_id)
