SELECT
    conversation_id, c.created_at,
    min(p.created_at) FILTER (is_message) AS first_message_at,
    min(p.created_at) FILTER (is_assignment) AS first_assignment_at,
    min(p.created_at) FILTER (is_snooze) AS first_snooze_at,
    min(p.created_at) FILTER (is_close) AS first_close_at
FROM stg_conversations c
LEFT JOIN stg_parts p USING (conversation_id)
GROUP BY ALL
