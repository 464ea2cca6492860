SELECT part_group, author_type, count(*) AS nb_events FROM stg_parts GROUP BY ALL
