SELECT state, count(*) AS volume
FROM stg_conversations
GROUP BY state
ORDER BY list_position(['open', 'snoozed', 'closed'], state) NULLS LAST, state NULLS LAST
