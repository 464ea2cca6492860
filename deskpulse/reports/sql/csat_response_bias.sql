-- Rating response and satisfaction per first-response bucket, and overall when reweighted.
WITH measured AS (
    SELECT
        bucket AS frt_bucket, count(*) AS volume, count(csat_rating) AS n_csat,
        100 * n_csat / volume AS pct_response,
        avg(csat_rating) AS avg_csat,
        100 * avg(is_csat_positive::INTEGER) AS pct_positive
    FROM inbound_support_conversations, unnest([frt_bucket, 'all']) counted_in(bucket)
    GROUP BY bucket
), reweighted AS (
    SELECT
        'all' AS frt_bucket,
        sum(volume * avg_csat) / sum(volume) AS weighted_avg_csat,
        sum(volume * pct_positive) / sum(volume) AS weighted_pct_positive
    FROM measured
    WHERE measured.frt_bucket <> 'all' AND n_csat > 0
)
SELECT * FROM measured LEFT JOIN reweighted USING (frt_bucket)
