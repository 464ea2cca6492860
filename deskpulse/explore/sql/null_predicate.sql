SELECT conversation_id, csat_rated_teammate_id IS NULL AS lacks_teammate, csat_created_at IS NULL AS lacks_time
FROM stg_conversations
WHERE csat_rating IS NOT NULL
