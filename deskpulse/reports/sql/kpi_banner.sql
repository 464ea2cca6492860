-- The last two support weeks side by side.
SELECT
    conversation_created_week, label, count(*) AS volume,
    round(1000 * count(*) FILTER (is_replied_under_5min) / volume) / 10 AS pct_under_5min,
    round(1000 * count(*) FILTER (is_csat_positive) / volume) / 10 AS pct_csat_positive,
    round(1000 * count(csat_rating) / volume) / 10 AS pct_csat_response,
    median(resolution_minutes) AS median_resolution_min
FROM banner_conversations
GROUP BY conversation_created_week, label
