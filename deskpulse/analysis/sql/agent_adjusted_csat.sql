-- Each member's ratings against the team's mean for the same response bucket and priority.
WITH compared AS (
    SELECT admin_id, csat_rating, avg(csat_rating) OVER (PARTITION BY frt_bucket, is_priority) AS expected
    FROM fct_conversations
    JOIN support_agents ON admin_id = csat_rated_teammate_id
    WHERE csat_rating BETWEEN 1 AND 5
)
SELECT admin_id, count(*) AS n_csat, avg(csat_rating) AS avg_csat, avg(expected) AS expected_csat,
    (avg_csat - expected_csat) * n_csat / (n_csat + 20) AS adjusted_gap
FROM compared
GROUP BY admin_id
