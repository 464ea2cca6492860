-- First-response time counted from Monday to Friday, 09:00 to 18:00 in Paris.
WITH days_waited AS (
    SELECT
        conversation_id, frt_seconds, epoch_ms(conversation_created_at) // 1000 AS asked,
        unnest(generate_series(conversation_created_at::DATE, first_admin_reply_at::DATE, INTERVAL 1 DAY)) AS midnight
    FROM first_response
    WHERE frt_seconds IS NOT NULL
), shifts AS (
    SELECT
        *,
        epoch_ms(timezone('Europe/Paris', midnight + INTERVAL 9 HOUR)) // 1000 AS opens,
        opens + if(isodow(midnight) <= 5, 9 * 3600, 0) AS closes
    FROM days_waited
)
SELECT
    conversation_id, frt_seconds,
    sum(greatest(0, least(closes, asked + frt_seconds) - greatest(opens, asked)))::BIGINT AS business_seconds,
    bool_or(opens <= asked AND asked < closes) AS created_in_hours,
    business_seconds < 300 AS is_under_5_business_min
FROM shifts
GROUP BY conversation_id, frt_seconds
