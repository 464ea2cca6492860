-- Each conversation's requester, contact and account.
SELECT r.conversation_id, r.user_id, c.contact_id, a.account_id, a.segment, a.mrr_cents,
    r.created_at::DATE - a.signed_on AS tenure_days
FROM conversation_requests r
LEFT JOIN (
    SELECT DISTINCT ON (user_id) * FROM crm_contacts ORDER BY user_id, updated_at DESC NULLS LAST, contact_id DESC
) c ON c.user_id = r.user_id
LEFT JOIN crm_accounts a ON a.account_id = c.account_id
