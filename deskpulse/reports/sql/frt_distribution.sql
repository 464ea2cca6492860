-- Support conversations per first-response bucket.
SELECT
    frt_bucket, count(*) AS nb_conversations,
    round(1000 * nb_conversations / (SELECT count(*) FROM support_conversations)) / 10 AS pct,
    label
FROM support_conversations
JOIN bucket_labels USING (frt_bucket)
GROUP BY frt_bucket, label
