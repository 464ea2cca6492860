-- How often a product use is followed by a conversation within half an hour.
WITH uses AS (
    SELECT DISTINCT *, EXISTS (
        FROM conversation_requests r
        WHERE r.user_id = u.user_id AND created_at BETWEEN occurred_at AND occurred_at + INTERVAL 30 MINUTE
    ) AS is_followed
    FROM product_usage u
    WHERE user_id IS NOT NULL
)
SELECT feature, outcome, count(*) AS nb_uses, count(DISTINCT user_id) AS nb_users,
    count(*) FILTER (is_followed) AS nb_followed, 100 * nb_followed / nb_uses AS pct_followed
FROM uses
GROUP BY feature, outcome
