SELECT conversation_id, date_diff('second', created_at, updated_at) AS active_seconds,
    date_diff('minute', created_at, updated_at) AS active_minutes
FROM stg_conversations
