SELECT isoyear(created_at) AS year_iso, weekofyear(created_at) AS week_iso, isodow(created_at) AS day_iso,
    count(*) AS volume
FROM stg_conversations
GROUP BY ALL
