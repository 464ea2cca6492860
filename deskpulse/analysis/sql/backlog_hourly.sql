-- The open support backlog at every full hour.
SELECT
    snapshot_at,
    count(conversation_id) AS nb_open,
    count(conversation_id) FILTER (first_admin_reply_at IS NULL OR first_admin_reply_at > snapshot_at)
        AS nb_unanswered,
    avg((epoch_ms(snapshot_at) - epoch_ms(conversation_created_at)) / 3600000) AS avg_age_hours
FROM range(TIMESTAMP '2021-10-01', TIMESTAMP '2022-04-01', INTERVAL 1 HOUR) hours(snapshot_at)
LEFT JOIN support_conversations
    ON conversation_created_at <= snapshot_at AND snapshot_at < coalesce(closed_at, TIMESTAMP 'infinity')
GROUP BY snapshot_at
