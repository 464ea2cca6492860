SELECT conversation_id, created_at, 'opened' AS milestone FROM stg_conversations
UNION ALL
SELECT conversation_id, created_at, 'closed' FROM stg_parts WHERE is_close
