-- The calendar from 2021 to 2027, widened to the whole years in which conversations were created.
WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(min(year(created_at)), 2021), 1, 1), make_date(greatest(max(year(created_at)), 2027), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS date_day
    FROM stg_conversations
)
SELECT
    date_day, year(date_day) AS year_num, month(date_day) AS month_num, day(date_day) AS day_of_month,
    isodow(date_day) AS day_of_week_iso, strftime(date_day, '%A') AS day_name,
    isoyear(date_day) AS year_iso, weekofyear(date_day) AS week_iso,
    date_day - (day_of_week_iso - 1)::INTEGER AS week_start_date,
    make_date(year_num, month_num, 1) AS month_start_date,
    day_name IN ('Saturday', 'Sunday') AS is_weekend
FROM days
