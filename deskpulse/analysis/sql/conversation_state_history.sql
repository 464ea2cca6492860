-- Periods in which a conversation kept its state, assignee and priority.
WITH versions AS (
    SELECT DISTINCT ON (id, updated_at)
        id AS conversation_id,
        try_cast(regexp_extract(updated_at, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) Z$', 1) AS TIMESTAMP)
            AS valid_from,
        state, try_cast(assignee AS JSON) ->> 'id' AS assignee_id, priority = 'priority' AS is_priority
    FROM raw_conversations
    ORDER BY id, updated_at, _sdc_sequence DESC, created_at DESC, waiting_since DESC, snoozed_until DESC,
        state DESC, is_open DESC, is_read DESC, priority DESC, assignee DESC
), changes AS (
    SELECT *, json_array(state, assignee_id, is_priority)::VARCHAR AS status
    FROM versions
    WHERE conversation_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY conversation_id ORDER BY valid_from)
)
SELECT
    conversation_id, row_number() OVER in_time AS period_no, state, assignee_id, is_priority,
    valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY conversation_id ORDER BY valid_from)
