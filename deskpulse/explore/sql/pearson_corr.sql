SELECT frt_bucket, nullif(corr(nb_admin_messages, resolution_minutes), 'NaN') AS pearson_corr
FROM fct_conversations
GROUP BY ALL
