-- Handoffs per pair of assignees.
WITH handoffs AS (
    SELECT
        assignee_id AS from_id, next_assignee_id AS to_id, held_seconds, csat_rating,
        row_number() OVER (PARTITION BY from_id, to_id, conversation_id) = 1 AS counts_conversation
    FROM assignment_spells
    LEFT JOIN stg_conversations USING (conversation_id)
    WHERE end_reason = 'reassigned'
)
SELECT
    from_id, to_id, count(*) AS nb_handoffs,
    count(*) FILTER (counts_conversation) AS nb_conversations,
    median(held_seconds) AS median_held_seconds,
    avg(csat_rating) FILTER (counts_conversation) AS avg_csat
FROM handoffs
GROUP BY ALL
