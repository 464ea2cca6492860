-- Customers by the month of their first conversation, and by each later month they wrote in.
WITH placed AS (
    SELECT user_id, created_at, date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM conversation_requests
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), sized AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS cohort_size FROM placed
)
SELECT cohort_month, date_diff('month', cohort_month, created_at) AS months_later,
    count(DISTINCT user_id) AS nb_customers, count(*) AS nb_conversations,
    100 * nb_customers / cohort_size AS pct_of_cohort
FROM sized
GROUP BY cohort_month, months_later, cohort_size
