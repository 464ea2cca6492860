SELECT
    conversation_created_week,
    round(sum(resolution_minutes) / count(resolution_minutes)) AS avg_resolution_min,
    round(1000 * count(*) FILTER (is_one_touch) / count(*)) / 10 AS pct_one_touch,
    round(100 * sum(csat_rating) / count(csat_rating)) / 100 AS avg_csat,
    round(1000 * sum(nb_assignments) / count(*)) / 1000 AS avg_assignments
FROM fct_conversations
GROUP BY ALL
