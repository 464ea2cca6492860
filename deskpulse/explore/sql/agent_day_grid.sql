SELECT admin_id, date_day, count(author_id) AS nb_closes
FROM (
    SELECT admin_id, unnest(generate_series(DATE '2021-10-01', DATE '2022-03-31', INTERVAL 1 DAY))::DATE AS date_day
    FROM support_agents
)
LEFT JOIN stg_parts ON is_close AND author_id = admin_id AND created_at::DATE = date_day
GROUP BY ALL
