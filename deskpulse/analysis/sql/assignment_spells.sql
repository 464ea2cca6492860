-- Who held each conversation from when to when.
WITH changes AS (
    SELECT *, if(is_assignment, assigned_to_id, NULL) AS holder
    FROM ordered_events
    WHERE is_assignment OR is_close
    QUALIFY holder IS DISTINCT FROM lag(holder) OVER (PARTITION BY conversation_id ORDER BY event_no)
)
SELECT
    s.conversation_id,
    row_number() OVER (PARTITION BY s.conversation_id ORDER BY s.event_no) AS spell_no,
    s.holder AS assignee_id,
    s.assigned_to_type AS assignee_type,
    s.created_at AS started_at,
    e.created_at AS ended_at,
    CASE
        WHEN e.is_close THEN 'closed'
        WHEN e.holder IS NOT NULL THEN 'reassigned'
        WHEN e.is_assignment THEN 'unassigned'
        ELSE 'open'
    END AS end_reason,
    date_diff('second', started_at, ended_at) AS held_seconds,
    e.holder AS next_assignee_id
FROM changes s
ASOF LEFT JOIN changes e ON e.conversation_id = s.conversation_id AND s.event_no < e.event_no
WHERE s.holder IS NOT NULL
