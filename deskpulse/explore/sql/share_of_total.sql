SELECT part_group, count(*) AS nb_events, 100 * nb_events / (SELECT count(*) FROM stg_parts) AS pct
FROM stg_parts
GROUP BY part_group
