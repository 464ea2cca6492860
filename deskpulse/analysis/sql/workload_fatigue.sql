-- Speed and ratings by weekday and by how much the responder had already written that week.
WITH loaded AS (
    SELECT f.*, (
        SELECT count(*) FROM admin_messages m
        WHERE m.admin_id = f.first_responder_admin_id
            AND m.sent_at >= date_trunc('week', f.first_admin_reply_at) AND m.sent_at < f.first_admin_reply_at
    ) AS sent_before
    FROM fct_conversations f
    JOIN support_agents ON admin_id = first_responder_admin_id
    WHERE is_handled_by_support AND frt_seconds IS NOT NULL
), ranked AS (
    SELECT *, 1 + 4 * (rank() OVER (PARTITION BY first_responder_admin_id ORDER BY sent_before) - 1)
        // count(*) OVER (PARTITION BY first_responder_admin_id) AS load_quartile
    FROM loaded
)
SELECT isodow(first_admin_reply_at) AS day_iso, load_quartile, count(*) AS volume, avg(sent_before) AS avg_load,
    100 * avg(is_replied_under_5min::INTEGER) AS pct_under_5min, count(csat_rating) AS n_csat,
    avg(csat_rating) AS avg_csat, 100 * avg(is_csat_positive::INTEGER) AS pct_csat_positive
FROM ranked
GROUP BY ALL
