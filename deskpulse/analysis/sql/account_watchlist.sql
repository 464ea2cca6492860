-- Accounts whose last four weeks were worse or much busier than the four before.
SELECT
    account_id, segment, mrr_cents,
    count(*) FILTER (created_at >= DATE '2022-03-04') AS nb_recent,
    count(*) - nb_recent AS nb_before,
    count(*) FILTER (created_at >= DATE '2022-03-04' AND csat_rating <= 2) AS nb_recent_negative,
    count(*) FILTER (csat_rating <= 2) - nb_recent_negative AS nb_negative_before
FROM stg_conversations
JOIN conversation_accounts USING (conversation_id)
WHERE account_id IS NOT NULL AND created_at::DATE BETWEEN DATE '2022-02-04' AND DATE '2022-03-31'
GROUP BY account_id, segment, mrr_cents
HAVING nb_recent_negative > nb_negative_before OR (nb_recent >= 3 AND nb_recent >= 2 * nb_before)
