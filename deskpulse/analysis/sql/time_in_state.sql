-- The length of finished state periods, by state and week of start.
SELECT date_trunc('week', valid_from)::DATE AS week_start_date, state, count(*) AS nb_periods,
    sum(hours) AS total_hours, median(hours) AS median_hours
FROM (SELECT *, date_diff('second', valid_from, valid_to) / 3600 AS hours FROM conversation_state_history)
WHERE valid_to IS NOT NULL
GROUP BY ALL
