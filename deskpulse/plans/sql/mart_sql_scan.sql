-- Conversations per month and last support assignee.
SELECT
    date_trunc('month', conversation_created_date)::DATE AS month_start_date, admin_id, first_name AS agent,
    count(*) AS nb_conversations,
    count(*) FILTER (is_open) AS nb_open,
    count(*) FILTER (is_priority) AS nb_priority,
    count(*) FILTER (is_one_touch) AS nb_one_touch,
    count(*) FILTER (isodow(conversation_created_date) > 5) AS nb_weekend
FROM fct_conversations
JOIN dim_agents ON admin_id = last_support_assignee_id
WHERE year(conversation_created_date) BETWEEN 2021 AND 2027
GROUP BY ALL
