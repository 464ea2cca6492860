SELECT date_day, (SELECT count(*) FROM stg_conversations WHERE created_at::DATE = date_day) AS nb_conversations
FROM (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS date_day
    FROM stg_conversations
)
