SELECT state, count(*) FILTER (is_priority) AS nb_priority, count(*) - count(final_assignee_id) AS nb_unassigned
FROM stg_conversations
GROUP BY ALL
