-- Volume and satisfaction on both sides of every response target up to a day.
SELECT
    threshold_minutes,
    count(*) FILTER (met) AS n_within,
    count(*) FILTER (NOT met) AS n_beyond,
    count(csat_rating) FILTER (met) AS n_rated_within,
    count(csat_rating) FILTER (NOT met) AS n_rated_beyond,
    100 * avg(is_csat_positive::INTEGER) FILTER (met) AS pct_positive_within,
    100 * avg(is_csat_positive::INTEGER) FILTER (NOT met) AS pct_positive_beyond
FROM (
    SELECT *, frt_seconds < 60 * threshold_minutes AS met
    FROM range(1, 1441) targets(threshold_minutes)
    LEFT JOIN support_conversations ON frt_seconds IS NOT NULL
)
GROUP BY ALL
