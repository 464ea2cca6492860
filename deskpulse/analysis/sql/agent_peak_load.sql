-- Spells held at once, probed at every midnight and at every start of a spell.
WITH probes AS (
    SELECT admin_id, unnest(generate_series(TIMESTAMP '2021-10-01', TIMESTAMP '2022-03-31', INTERVAL 1 DAY)) AS instant
    FROM support_agents
    UNION
    SELECT admin_id, started_at
    FROM assignment_spells
    JOIN support_agents ON admin_id = assignee_id
    WHERE started_at::DATE BETWEEN DATE '2021-10-01' AND DATE '2022-03-31'
), levels AS (
    SELECT
        admin_id, instant,
        count(started_at) FILTER (ended_at IS NULL OR ended_at > instant) AS held,
        count(*) FILTER (started_at = instant) AS started
    FROM probes
    LEFT JOIN assignment_spells ON assignee_id = admin_id AND started_at <= instant
    GROUP BY ALL
)
SELECT admin_id, instant::DATE AS date_day, arg_min(held, instant) AS held_at_start, max(held) AS peak_held,
    sum(started)::BIGINT AS nb_started
FROM levels
GROUP BY ALL
