SELECT conversation_id, created_at
FROM stg_conversations
QUALIFY created_at >= date_trunc('week', max(created_at) OVER ())
