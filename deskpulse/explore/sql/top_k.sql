SELECT conversation_id, count(*) AS nb_events
FROM stg_parts
WHERE conversation_id IS NOT NULL
GROUP BY ALL
ORDER BY nb_events DESC, conversation_id
LIMIT 10
