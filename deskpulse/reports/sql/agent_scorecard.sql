-- Each roster member as first responder and as rated teammate.
SELECT admin_id, first_name AS agent, responded.*, rated.*
FROM support_agents, LATERAL (
    SELECT
        count(*) AS nb_first_replied,
        round(median(frt_seconds) / 6) / 10 AS median_frt_min,
        round(1000 * count(*) FILTER (is_replied_under_5min) / nullif(count(*), 0)) / 10 AS pct_under_5min
    FROM fct_conversations
    WHERE first_responder_admin_id = admin_id
) responded, LATERAL (
    SELECT
        count(csat_rating) AS nb_csat,
        round(100 * sum(csat_rating) / count(csat_rating)) / 100 AS avg_csat,
        round(1000 * count(*) FILTER (is_csat_positive) / nullif(count(*), 0)) / 10 AS pct_csat_positive
    FROM fct_conversations
    WHERE csat_rated_teammate_id = admin_id
) rated
