SELECT
    CASE
        WHEN resolution_minutes >= 7 * 24 * 60 THEN 'later'
        WHEN resolution_minutes >= 24 * 60 THEN 'within_week'
        WHEN resolution_minutes >= 60 THEN 'within_day'
        WHEN resolution_minutes < 60 THEN 'within_hour'
    END AS resolved,
    count(*) AS volume
FROM fct_conversations
GROUP BY ALL
