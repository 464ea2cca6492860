-- Each run of customer messages, and the human reply that follows it.
WITH messages AS (
    SELECT *, count(*) FILTER (is_admin) OVER (PARTITION BY conversation_id ORDER BY event_no) AS replies_so_far
    FROM ordered_events
    WHERE is_message
), turns AS (
    SELECT conversation_id, replies_so_far, min(created_at) AS asked_at, count(*) AS nb_customer_messages
    FROM messages
    WHERE is_customer
    GROUP BY ALL
)
SELECT
    t.conversation_id,
    row_number() OVER (PARTITION BY t.conversation_id ORDER BY t.replies_so_far) AS turn_no,
    asked_at, nb_customer_messages,
    r.created_at AS replied_at,
    r.author_id AS responder_admin_id,
    date_diff('second', asked_at, replied_at) AS wait_seconds
FROM turns t
LEFT JOIN (FROM messages WHERE is_admin) r
    ON r.conversation_id = t.conversation_id AND r.replies_so_far = t.replies_so_far + 1
