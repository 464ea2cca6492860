SELECT conversation_id, min(created_at) AS first_event_at, max(created_at) AS last_event_at
FROM stg_parts
GROUP BY ALL
