-- Messages, first responses and ratings per active agent and day.
SELECT
    admin_id, first_name, date_day,
    date_trunc('week', date_day)::DATE AS week_start_date,
    isodow(date_day) AS day_of_week_iso,
    strftime(date_day, '%A') AS day_name,
    count(*) FILTER (kind = 'message') AS nb_messages_sent,
    count(DISTINCT conversation_id) AS nb_conversations_touched,
    count(*) FILTER (kind = 'response') AS nb_conversations_first_replied,
    avg(frt_minutes) AS avg_frt_minutes,
    median(frt_minutes) AS median_frt_minutes,
    100 * avg(is_replied_under_5min::INTEGER) AS pct_under_5min,
    count(csat_rating) AS nb_csat_received,
    avg(csat_rating) AS avg_csat,
    100 * avg((csat_rating >= 4)::INTEGER) AS pct_csat_positive
FROM agent_work_items
GROUP BY ALL
