SELECT created_at::DATE AS date_day, count(*) FILTER (is_customer) AS nb_customer,
    count(*) FILTER (is_admin) AS nb_admin, count(*) FILTER (is_bot) AS nb_bot
FROM stg_parts
WHERE is_message
GROUP BY ALL
