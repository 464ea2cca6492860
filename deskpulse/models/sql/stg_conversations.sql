-- One typed row per conversation. Garbled cells read as null.
SELECT
    id AS conversation_id,
    try_cast(regexp_extract(
        COLUMNS('^(created_at|updated_at|waiting_since|snoozed_until)$'),
        '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) Z$', 1
    ) AS TIMESTAMP),
    state, is_open, is_read,
    priority = 'priority' AS is_priority,
    holder ->> 'id' AS final_assignee_id,
    holder ->> 'type' AS final_assignee_type,
    try_cast(round(try_cast(feedback ->> 'rating' AS DOUBLE)) AS INTEGER) AS csat_rating,
    feedback ->> 'remark' AS csat_remark,
    make_timestamp(epoch_us(try_strptime(feedback ->> 'created_at', '%Y-%m-%dT%H:%M:%S%z'))) AS csat_created_at,
    feedback -> 'teammate' ->> 'id' AS csat_rated_teammate_id,
    [tag ->> 'name' FOR tag IN try_cast(try_cast(tags AS JSON) AS JSON[])] AS tag_names
FROM (
    SELECT *, try_cast(assignee AS JSON) AS holder, try_cast(conversation_rating AS JSON) AS feedback
    FROM current_conversation_versions
)
