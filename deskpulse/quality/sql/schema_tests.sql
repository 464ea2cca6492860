-- Missing values, unknown codes and broken links in the staged tables.
WITH on_conversations AS (
    SELECT
        count(*) FILTER (created_at IS NULL) AS conversation_created_not_null,
        count(*) FILTER (state NOT IN ('open', 'closed', 'snoozed')) AS state_accepted,
        count(*) FILTER (NOT EXISTS (FROM stg_parts p WHERE p.conversation_id = c.conversation_id))
            AS conversation_has_events
    FROM stg_conversations c
), on_events AS (
    SELECT
        count(*) FILTER (p.conversation_id IS NULL) AS event_conversation_not_null,
        count(*) FILTER (p.created_at IS NULL) AS event_created_not_null,
        count(p.conversation_id) - count(c.conversation_id) AS event_conversation_exists,
        count(*) FILTER (part_group NOT IN ('Message', 'Assignment', 'Close', 'Snooze', 'Note', 'Open'))
            AS group_accepted,
        count(*) FILTER (author_type NOT IN ('admin', 'user', 'bot', 'lead')) AS author_type_accepted,
        count(*) FILTER (p.conversation_created_at <> c.created_at) AS creation_copy_matches
    FROM stg_parts p
    LEFT JOIN stg_conversations c ON c.conversation_id = p.conversation_id
)
UNPIVOT (FROM on_conversations POSITIONAL JOIN on_events) ON COLUMNS(*) INTO NAME test_name VALUE failures
