SELECT conversation_id, state = 'closed' AS is_closed, csat_rating > 3 AS is_happy, csat_rating < 3 AS is_unhappy
FROM stg_conversations
