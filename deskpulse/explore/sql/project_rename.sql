SELECT conversation_id AS ticket_id, created_at AS opened_at, state AS status, NOT is_read AS is_unread
FROM stg_conversations
