-- Daily counts per tag against the same weekday of the four weeks before.
WITH daily AS (
    SELECT tag_name, created_at::DATE AS date_day, count(*) AS nb_conversations
    FROM stg_conversations, unnest(list_distinct(tag_names)) used(tag_name)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN date_day - 28 >= (SELECT min(created_at)::DATE FROM stg_conversations) THEN (
        SELECT ifnull(sum(earlier.nb_conversations), 0) / 4
        FROM daily earlier
        WHERE earlier.tag_name = d.tag_name AND d.date_day - earlier.date_day IN (7, 14, 21, 28)
    ) END AS baseline
    FROM daily d
)
SELECT *, (nb_conversations >= 5 AND nb_conversations >= 3 * baseline) IS TRUE AS is_spike
FROM compared
