-- Each conversation against the same customer's earlier ones.
SELECT
    conversation_id, user_id,
    lag(conversation_id) OVER in_time AS previous_conversation_id,
    date_diff('second', lag(created_at) OVER in_time, created_at) AS gap_seconds,
    list_has_any(ifnull(tag_names, []), lag(ifnull(tag_names, [])) OVER in_time) AS shares_tag,
    (
        SELECT count(*)
        FROM conversation_requests earlier
        WHERE earlier.user_id = r.user_id
            AND earlier.created_at >= r.created_at - INTERVAL 7 DAY
            AND (earlier.created_at, earlier.conversation_id) < (r.created_at, r.conversation_id)
    ) AS nb_prior_7d
FROM conversation_requests r
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
WINDOW in_time AS (PARTITION BY user_id ORDER BY created_at, conversation_id)
