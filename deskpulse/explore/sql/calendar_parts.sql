SELECT year(created_at) AS year_num, month(created_at) AS month_num, day(created_at) AS day_num,
    hour(created_at) AS hour_num, count(*) AS volume
FROM stg_conversations
GROUP BY ALL
