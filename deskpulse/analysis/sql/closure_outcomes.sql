-- Closes per closer, and how often the customer wrote again before the next close.
WITH numbered AS (
    SELECT *, count(*) FILTER (is_close) OVER (PARTITION BY conversation_id ORDER BY event_no) AS close_no
    FROM ordered_events
), judged AS (
    SELECT
        *,
        close_no = max(close_no) OVER (PARTITION BY conversation_id) AS is_final,
        bool_or(is_message AND is_customer) OVER (PARTITION BY conversation_id, close_no) AS is_reopened
    FROM numbered
)
SELECT
    author_id AS closer_id, count(*) AS nb_closes,
    count(*) FILTER (is_final) AS nb_final,
    count(*) FILTER (is_reopened) AS nb_reopened,
    100 * nb_reopened / nb_closes AS pct_reopened
FROM judged
WHERE is_close
GROUP BY closer_id
