SELECT date_trunc('month', created_at)::DATE AS month_start_date,
    date_trunc('week', created_at)::DATE AS week_start_date, count(*) AS volume
FROM stg_conversations
GROUP BY ALL
