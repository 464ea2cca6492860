-- Support measures for every combination of week, responder and priority.
SELECT
    grouping(conversation_created_week, first_responder_admin_id, is_priority) AS rolled_up,
    conversation_created_week, first_responder_admin_id, is_priority,
    count(*) AS volume,
    100 * avg(is_replied_under_5min::INTEGER) AS pct_under_5min,
    100 * avg(is_one_touch::INTEGER) AS pct_one_touch,
    100 * avg(is_csat_positive::INTEGER) AS pct_csat_positive,
    median(frt_minutes) AS median_frt_min
FROM support_conversations
GROUP BY CUBE (conversation_created_week, first_responder_admin_id, is_priority)
HAVING volume > 0
