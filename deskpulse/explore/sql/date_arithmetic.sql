SELECT conversation_id, updated_at + INTERVAL 2 DAY AS remind_at, created_at::DATE + 14 AS escalate_on,
    escalate_on <= DATE '2022-03-31' AS is_overdue
FROM stg_conversations
WHERE is_open
