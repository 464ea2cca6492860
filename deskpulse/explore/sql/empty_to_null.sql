SELECT csat_rating, count(*) AS volume, count(*) FILTER (len(csat_remark) > 0) AS nb_explained
FROM stg_conversations
GROUP BY ALL
