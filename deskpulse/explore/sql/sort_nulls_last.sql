SELECT final_assignee_id, sum(csat_rating) / count(csat_rating) AS avg_csat
FROM stg_conversations
GROUP BY ALL
ORDER BY avg_csat DESC NULLS LAST, final_assignee_id NULLS LAST
