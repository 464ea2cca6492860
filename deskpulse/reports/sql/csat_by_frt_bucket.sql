-- The mix of ratings per first-response bucket.
SELECT
    frt_bucket, count(*) AS n_csat,
    round(100 * sum(csat_rating) / n_csat) / 100 AS avg_csat,
    round(1000 * count(*) FILTER (csat_rating >= 4) / n_csat) / 10 AS pct_positive,
    round(1000 * count(*) FILTER (csat_rating <= 2) / n_csat) / 10 AS pct_negative,
    label,
    round(100 - pct_positive - pct_negative, 1) AS pct_neutral
FROM inbound_support_conversations
JOIN bucket_labels USING (frt_bucket)
WHERE has_csat
GROUP BY frt_bucket, label
