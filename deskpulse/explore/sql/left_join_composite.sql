SELECT *, (
    SELECT nullif(count(*), 0) FROM stg_parts WHERE is_close AND author_id = admin_id AND created_at::DATE = date_day
) AS nb_closes
FROM (SELECT admin_id, sent_date AS date_day, count(*) AS nb_messages FROM admin_messages GROUP BY ALL)
