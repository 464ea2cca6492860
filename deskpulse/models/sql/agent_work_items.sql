-- Every message, first response and rating of an active agent, on a dense grid of the study's days.
WITH grid AS (
    SELECT admin_id, first_name,
        unnest(generate_series(DATE '2021-10-01', DATE '2022-03-31', INTERVAL 1 DAY))::DATE AS date_day
    FROM support_agents
    WHERE is_active
), items AS (
    SELECT 'message' AS kind, admin_id, sent_date AS date_day, conversation_id
    FROM admin_messages
    UNION ALL BY NAME
    SELECT 'response' AS kind, first_responder_admin_id AS admin_id, first_admin_reply_at::DATE AS date_day,
        frt_minutes, is_replied_under_5min
    FROM first_response
    UNION ALL BY NAME
    SELECT 'rating' AS kind, csat_rated_teammate_id AS admin_id, csat_created_at::DATE AS date_day, csat_rating
    FROM stg_conversations
)
SELECT * FROM grid LEFT JOIN items USING (admin_id, date_day)
