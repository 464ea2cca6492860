-- Speed, satisfaction and revenue at risk by segment and tenure.
SELECT
    segment,
    if(tenure_days < 0, 0, tenure_days // 365) AS tenure_years,
    count(*) AS volume,
    count(DISTINCT account_id) AS nb_accounts,
    100 * avg(is_replied_under_5min::INTEGER) AS pct_under_5min,
    count(csat_rating) AS n_csat,
    avg(csat_rating) AS avg_csat,
    ifnull(list_sum([pair[2] FOR pair IN list(DISTINCT [account_id, mrr_cents]) FILTER (is_csat_negative)]), 0)::BIGINT
        AS mrr_at_risk_cents
FROM inbound_support_conversations
JOIN conversation_accounts USING (conversation_id)
GROUP BY segment, tenure_years
