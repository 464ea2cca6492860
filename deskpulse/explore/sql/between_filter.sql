SELECT conversation_id, created_at, csat_rating
FROM stg_conversations
WHERE created_at::TIME >= TIME '08:00' AND created_at::TIME < TIME '18:00' AND (csat_rating < 2 OR csat_rating > 4)
