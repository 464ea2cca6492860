SELECT is_priority, if(is_priority, 120, 300)::BIGINT AS target_seconds, count(*) AS volume,
    100 * count(*) FILTER (frt_seconds < if(is_priority, 120, 300)) / volume AS pct_met
FROM fct_conversations
WHERE is_priority IS NOT NULL
GROUP BY is_priority
