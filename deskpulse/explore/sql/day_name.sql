SELECT strftime(created_at, '%A') AS day_name, count(*) AS volume FROM stg_conversations GROUP BY ALL
