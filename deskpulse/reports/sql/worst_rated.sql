-- The five newest one-star conversations.
SELECT conversation_id, conversation_created_at, csat_rating, csat_remark, nb_admin_messages, frt_minutes,
    tag_names
FROM fct_conversations
WHERE csat_rating = 1
ORDER BY conversation_created_at DESC NULLS LAST, conversation_id
LIMIT 5
