SELECT is_priority, count(*) AS volume, median(frt_seconds) AS median_frt_seconds FROM fct_conversations GROUP BY ALL
