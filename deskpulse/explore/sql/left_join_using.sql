SELECT conversation_id, state, min(p.created_at) FILTER (is_snooze) AS first_snooze_at
FROM stg_conversations
LEFT JOIN stg_parts p USING (conversation_id)
GROUP BY ALL
