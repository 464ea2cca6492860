-- Every message of a human agent, with calendar fields.
SELECT
    part_id, conversation_id, author_id AS admin_id, created_at AS sent_at,
    sent_at::DATE AS sent_date,
    hour(sent_at) AS sent_hour,
    isodow(sent_at) AS sent_day_of_week_iso,
    strftime(sent_at, '%A') AS sent_day_name,
    isoyear(sent_at) AS sent_year_iso,
    weekofyear(sent_at) AS sent_week_iso,
    sent_date - (sent_day_of_week_iso - 1)::INTEGER AS sent_week_start
FROM stg_parts
WHERE is_message AND is_admin
