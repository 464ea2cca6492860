-- The last two support weeks, on conversations that customers started.
SELECT
    conversation_created_week, label, count(*) AS volume,
    round(1000 * count(*) FILTER (is_replied_under_5min) / volume) / 10 AS pct_under_5min,
    round(1000 * count(*) FILTER (is_csat_positive) / volume) / 10 AS pct_csat_positive,
    round(median(resolution_minutes)) AS median_resolution_min
FROM banner_conversations
WHERE NOT is_outbound
GROUP BY conversation_created_week, label
