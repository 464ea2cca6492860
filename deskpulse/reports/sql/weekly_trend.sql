-- Weekly support volume, speed and satisfaction.
SELECT
    conversation_created_week, count(*) AS volume,
    round(1000 * count(*) FILTER (is_replied_under_5min) / volume) / 10 AS pct_under_5min,
    round(1000 * sum(is_csat_positive::INTEGER) / count(csat_rating)) / 10 AS pct_csat_positive,
    round(median(frt_seconds) / 6) / 10 AS median_frt_min
FROM support_conversations
GROUP BY conversation_created_week
