-- The failures of the eleven checks.
UNPIVOT (
    SELECT
        count(*) - count(DISTINCT conversation_id) AS check_fact_key,
        (SELECT count(*) - count(DISTINCT conversation_id) FROM stg_conversations) AS check_conversation_key,
        (SELECT count(*) - count(DISTINCT part_id) FROM stg_parts) AS check_part_key,
        count(*) FILTER (csat_rating < 1 OR csat_rating > 5) AS check_rating_range,
        count(*) FILTER (frt_seconds < 0) AS check_frt_sign,
        count(*) FILTER (resolution_minutes < 0) AS check_resolution_sign,
        count(*) FILTER (closed_at < conversation_created_at) AS check_close_order,
        (SELECT count(*) - count(DISTINCT conversation_id) FROM first_response) AS check_response_key,
        count(*) FILTER (is_handled_by_support AND first_support_assignee_id IS NULL) AS check_support_assignee,
        (count(*) < 1000)::BIGINT AS check_min_volume,
        (SELECT 4 - count(*) FROM dim_agents WHERE admin_id IN ('8100000', '8100137', '8100274', '8100411'))
            AS check_roster_complete
    FROM fct_conversations
) ON COLUMNS(*) INTO NAME test_name VALUE failures
