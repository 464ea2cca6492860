SELECT *
FROM (SELECT date_trunc('week', created_at)::DATE AS week_start_date, csat_rating FROM stg_conversations)
PIVOT (count(*) FOR csat_rating IN (1 AS stars_1, 2 AS stars_2, 3 AS stars_3, 4 AS stars_4, 5 AS stars_5))
