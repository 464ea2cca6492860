-- The Kaplan-Meier curve of time to resolution, by priority.
WITH observed AS (
    SELECT
        is_priority IS TRUE AS is_priority,
        (closed_at < TIMESTAMP '2022-04-01') IS TRUE AS resolved,
        date_sub('hour', conversation_created_at, if(resolved, closed_at, TIMESTAMP '2022-04-01')) AS hours
    FROM support_conversations
    WHERE conversation_created_at < TIMESTAMP '2022-04-01' AND (closed_at < conversation_created_at) IS NOT TRUE
), steps AS (
    SELECT
        is_priority, hours AS duration_hours,
        (SELECT count(*) FROM observed rest WHERE rest.is_priority = o.is_priority AND rest.hours >= o.hours)
            AS n_at_risk,
        count(*) FILTER (resolved) AS n_resolved,
        count(*) FILTER (NOT resolved) AS n_censored
    FROM observed o
    GROUP BY is_priority, hours
)
SELECT *, product(1 - n_resolved / n_at_risk) OVER (PARTITION BY is_priority ORDER BY duration_hours)
    AS still_open_share
FROM steps
