-- One wide row of measures per conversation.
WITH tallies AS (
    SELECT
        conversation_id,
        max(p.created_at) FILTER (is_close) AS closed_at,
        count(*) FILTER (is_message AND is_admin) AS nb_admin_messages,
        count(*) FILTER (is_message AND is_customer) AS nb_customer_messages,
        count(*) FILTER (is_message) AS nb_messages_total
    FROM stg_conversations
    LEFT JOIN stg_parts p USING (conversation_id)
    GROUP BY conversation_id
)
SELECT
    conversation_id, conversation_created_at,
    created_at::DATE AS conversation_created_date,
    date_trunc('week', created_at)::DATE AS conversation_created_week,
    closed_at,
    epoch_ms(closed_at) // 60000 - epoch_ms(created_at) // 60000 AS resolution_minutes,
    state, is_open, is_priority, final_assignee_id, final_assignee_type,
    first_support_assignee_id, last_support_assignee_id,
    is_handled_by_support IS TRUE AS is_handled_by_support,
    ifnull(nb_assignments, 0) AS nb_assignments,
    first_response.* EXCLUDE (conversation_id, conversation_created_at, is_outbound),
    is_outbound,
    nb_admin_messages, nb_customer_messages, nb_messages_total,
    nb_admin_messages = 1 AS is_one_touch,
    COLUMNS('^csat_'),
    csat_rating IS NOT NULL AS has_csat,
    csat_rating >= 4 AS is_csat_positive,
    csat_rating <= 2 AS is_csat_negative,
    tag_names
FROM stg_conversations
JOIN tallies USING (conversation_id)
JOIN first_response USING (conversation_id)
LEFT JOIN assignment_history USING (conversation_id)
