-- The last 28 days of support conversations by weekday and hour.
WITH recent AS (
    SELECT conversation_created_at AS created
    FROM support_conversations
    QUALIFY created + INTERVAL 28 DAY >= max(created) OVER ()
)
SELECT isodow(created) AS day_iso, strftime(created, '%A') AS day_name, hour(created) AS hour,
    count(*) AS nb_conversations
FROM recent
GROUP BY ALL
