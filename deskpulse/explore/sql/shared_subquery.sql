WITH daily AS (SELECT created_at::DATE AS date_day, count(*) AS volume FROM stg_conversations GROUP BY ALL)
SELECT *, (SELECT volume FROM daily earlier WHERE earlier.date_day = daily.date_day - 7) AS volume_week_before
FROM daily
