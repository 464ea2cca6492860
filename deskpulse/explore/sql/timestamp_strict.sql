SELECT conversation_id, updated_at FROM stg_conversations
