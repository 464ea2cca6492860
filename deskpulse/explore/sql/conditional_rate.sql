SELECT
    date_trunc('week', created_at)::DATE AS week_start_date,
    avg(points) AS pct_of_all,
    avg(points) FILTER (csat_rating IS NOT NULL) AS pct_of_rated,
    avg(points) FILTER (csat_rated_teammate_id IS NOT NULL) AS pct_of_asked
FROM (SELECT *, if(csat_rating >= 4, 100, 0) AS points FROM stg_conversations)
GROUP BY ALL
