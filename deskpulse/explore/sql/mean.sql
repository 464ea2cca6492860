SELECT date_trunc('week', created_at)::DATE AS week_start_date, avg(csat_rating) AS avg_csat,
    avg(csat_rating) FILTER (is_priority) AS avg_priority_csat
FROM stg_conversations
GROUP BY ALL
