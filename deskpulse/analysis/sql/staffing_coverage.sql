-- Demand against agent presence for every hour of the week.
WITH cells AS (
    SELECT day_iso, unnest(range(24)) AS hour FROM range(1, 8) weekdays(day_iso)
), demand AS (
    SELECT day_iso, hour, count(conversation_id) AS nb_conversations,
        100 * avg(is_replied_under_5min::INTEGER) AS pct_under_5min
    FROM cells
    LEFT JOIN inbound_support_conversations
        ON isodow(conversation_created_at) = day_iso AND hour(conversation_created_at) = hour
    GROUP BY ALL
), presence AS (
    SELECT day_iso, hour, count(admin_id) AS nb_agent_messages,
        count(DISTINCT sent_date || admin_id) AS agent_hours
    FROM cells
    LEFT JOIN (FROM admin_messages SEMI JOIN support_agents USING (admin_id))
        ON sent_day_of_week_iso = day_iso AND sent_hour = hour
    GROUP BY ALL
)
SELECT *, nb_conversations / nullif(agent_hours, 0) AS conversations_per_agent_hour
FROM demand
JOIN presence USING (day_iso, hour)
