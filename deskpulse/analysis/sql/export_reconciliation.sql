-- Each conversation version beside what the events up to it say.
WITH versions AS (
    SELECT DISTINCT ON (id, updated_at)
        id AS conversation_id,
        try_cast(regexp_extract(updated_at, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) Z$', 1) AS TIMESTAMP) AS seen_at,
        state, try_cast(assignee AS JSON) ->> 'id' AS assignee_id
    FROM raw_conversations
    ORDER BY id, updated_at, _sdc_sequence DESC, created_at DESC, waiting_since DESC, snoozed_until DESC,
        state DESC, is_open DESC, is_read DESC, priority DESC, assignee DESC
), events AS (
    SELECT *, CASE WHEN is_close THEN 'closed' WHEN is_snooze THEN 'snoozed'
        WHEN is_message AND is_customer OR part_group = 'Open' THEN 'open' END AS leads_to
    FROM stg_parts
    WHERE part_id IS NOT NULL
)
SELECT
    v.conversation_id, seen_at AS updated_at, state, assignee_id, count(part_id) AS nb_events,
    coalesce(last(leads_to ORDER BY created_at, part_id) FILTER (leads_to IS NOT NULL), 'open') AS replayed_state,
    last(assigned_to_id ORDER BY created_at, part_id) FILTER (is_assignment) AS replayed_assignee_id,
    CASE WHEN nb_events = 0 THEN 'no_events'
        WHEN state IS DISTINCT FROM replayed_state AND assignee_id IS DISTINCT FROM replayed_assignee_id
            THEN 'both_differ'
        WHEN state IS DISTINCT FROM replayed_state THEN 'state_differs'
        WHEN assignee_id IS DISTINCT FROM replayed_assignee_id THEN 'assignee_differs'
        ELSE 'ok' END AS verdict
FROM versions v
LEFT JOIN events e ON e.conversation_id = v.conversation_id AND created_at <= seen_at
WHERE v.conversation_id IS NOT NULL AND seen_at IS NOT NULL
GROUP BY v.conversation_id, seen_at, state, assignee_id
