SELECT
    date_trunc('week', created_at)::DATE AS week_start_date,
    count(DISTINCT if(is_admin, author_id, NULL)) AS nb_agents,
    count(DISTINCT if(is_customer, author_id, NULL)) AS nb_customers
FROM stg_parts
GROUP BY ALL
