-- The weekly trend of conversations that customers started.
SELECT
    conversation_created_week, count(*) AS volume,
    round(1000 * count(*) FILTER (is_replied_under_5min) / volume) / 10 AS pct_under_5min,
    round(1000 * sum(is_csat_positive::INTEGER) / count(csat_rating)) / 10 AS pct_csat_positive
FROM inbound_support_conversations
GROUP BY conversation_created_week
