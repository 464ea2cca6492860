-- The requester's product uses in the half hour up to each conversation.
SELECT DISTINCT ON (conversation_id)
    conversation_id, r.user_id, usage_id, feature, outcome, occurred_at,
    count(usage_id) OVER (PARTITION BY conversation_id) AS nb_recent_uses,
    count(*) FILTER (outcome = 'error') OVER (PARTITION BY conversation_id) AS nb_recent_errors
FROM conversation_requests r
LEFT JOIN (SELECT DISTINCT * FROM product_usage) u
    ON u.user_id = r.user_id AND occurred_at BETWEEN created_at - INTERVAL 30 MINUTE AND created_at
ORDER BY conversation_id, occurred_at DESC, usage_id DESC
