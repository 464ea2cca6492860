-- The linear link between first-response delay and rating.
SELECT round(1000 * nullif(corr(frt_seconds, csat_rating), 'NaN')) / 1000 AS pearson_corr,
    count(csat_rating) AS n
FROM inbound_support_conversations
