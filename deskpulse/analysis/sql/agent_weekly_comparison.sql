-- Active agents week by week, with rank and change.
SELECT
    admin_id, week_start_date,
    count(*) FILTER (kind = 'message') AS nb_messages_sent,
    count(DISTINCT conversation_id) AS nb_conversations_touched,
    count(*) FILTER (kind = 'response') AS nb_conversations_first_replied,
    median(frt_minutes) AS median_frt_minutes,
    100 * avg(is_replied_under_5min::INTEGER) AS pct_under_5min,
    count(csat_rating) AS nb_csat_received,
    avg(csat_rating) AS avg_csat,
    rank() OVER (PARTITION BY week_start_date ORDER BY nb_messages_sent DESC) AS workload_rank,
    nb_messages_sent - lag(nb_messages_sent) OVER (PARTITION BY admin_id ORDER BY week_start_date)
        AS messages_change
FROM (SELECT *, date_trunc('week', date_day)::DATE AS week_start_date FROM agent_work_items)
GROUP BY admin_id, week_start_date
