SELECT conversation_id::VARCHAR AS ticket, created_at::DATE AS created_on, is_priority::BIGINT AS priority_level
FROM stg_conversations
