SELECT conversation_id, is_priority, created_at
FROM stg_conversations
WHERE is_open
ORDER BY is_priority DESC NULLS LAST, created_at NULLS LAST, conversation_id
