-- One typed, classified row per event. Garbled cells read as null.
SELECT
    id AS part_id,
    conversation_id,
    try_cast(regexp_extract(
        COLUMNS('^(created_at|updated_at|notified_at|conversation_created_at)$'),
        '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) Z$', 1
    ) AS TIMESTAMP),
    part_group,
    try_cast(author AS JSON) ->> 'id' AS author_id,
    try_cast(author AS JSON) ->> 'type' AS author_type,
    author_type = 'bot' AS is_bot,
    author_type = 'admin' AS is_admin,
    author_type = 'user' AS is_customer,
    regexp_extract_all(assigned_to, $$'id':\s*'([^']+)'$$, 1)[1] AS assigned_to_id,
    regexp_extract_all(assigned_to, $$'type':\s*'([^']+)'$$, 1)[1] AS assigned_to_type,
    part_group = 'Message' AS is_message,
    part_group = 'Assignment' AS is_assignment,
    part_group = 'Close' AS is_close,
    part_group = 'Snooze' AS is_snooze
FROM current_event_versions
