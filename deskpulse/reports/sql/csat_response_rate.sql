-- The share of inbound support conversations that were rated.
SELECT count(*) AS total, sum(has_csat::INTEGER)::BIGINT AS avec_csat,
    round(1000 * avec_csat / total) / 10 AS pct_avec_csat
FROM inbound_support_conversations
