-- The rows that go when every user whose account no longer pays is erased.
WITH former AS (
    SELECT user_id
    FROM (SELECT DISTINCT ON (user_id) * FROM crm_contacts ORDER BY user_id, updated_at DESC NULLS LAST, contact_id DESC)
    JOIN crm_accounts USING (account_id)
    WHERE mrr_cents = 0 AND user_id IS NOT NULL
), theirs AS (
    SELECT conversation_id FROM conversation_accounts WHERE user_id IN (FROM former)
), judged_events AS (
    SELECT *, is_theirs OR (id IS NOT NULL AND bool_or(is_theirs) OVER (PARTITION BY id)) AS is_erased
    FROM (
        SELECT *, (conversation_id IN (FROM theirs) OR (try_cast(author AS JSON) ->> 'id') IN (FROM former)) IS TRUE
            AS is_theirs
        FROM raw_conversation_events
    )
), deleted AS (
    SELECT 'raw_conversation_events' AS table_name, id AS record_id FROM judged_events WHERE is_erased
    UNION ALL SELECT 'raw_conversations', id FROM raw_conversations WHERE id IN (FROM theirs)
    UNION ALL SELECT 'crm_contacts', contact_id FROM crm_contacts WHERE user_id IN (FROM former)
    UNION ALL SELECT 'product_usage', usage_id FROM product_usage WHERE user_id IN (FROM former)
    UNION ALL SELECT 'remark_labels', conversation_id FROM remark_labels WHERE conversation_id IN (FROM theirs)
    UNION ALL SELECT 'fct_conversations', conversation_id FROM theirs
)
SELECT table_name, record_id, 'deleted' AS action, count(*) AS n_rows FROM deleted GROUP BY ALL
