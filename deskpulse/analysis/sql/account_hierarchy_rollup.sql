-- Each account's chain of owners walked step by step, and the totals of its group.
WITH RECURSIVE walks AS (
    SELECT account_id, [account_id] AS chain, parent_account_id AS next_id FROM crm_accounts
    UNION ALL
    SELECT w.account_id, list_append(w.chain, a.account_id), a.parent_account_id
    FROM walks w
    JOIN crm_accounts a ON a.account_id = w.next_id
    WHERE NOT list_contains(w.chain, w.next_id)
), rooted AS (
    SELECT DISTINCT ON (account_id)
        account_id,
        list_contains(chain, next_id) IS TRUE AS reaches_loop,
        if(reaches_loop, list_min(chain[list_position(chain, next_id):]), chain[-1]) AS root_account_id,
        (list_position(chain, root_account_id) - 1)::BIGINT AS depth
    FROM walks
    ORDER BY account_id, len(chain) DESC
), loaded AS (
    SELECT a.account_id, a.mrr_cents, count(conversation_id) AS nb_conversations
    FROM crm_accounts a
    LEFT JOIN conversation_accounts USING (account_id)
    GROUP BY ALL
)
SELECT
    account_id, root_account_id, depth, reaches_loop, nb_conversations,
    count(*) OVER same_root AS group_accounts,
    (sum(nb_conversations) OVER same_root)::BIGINT AS group_conversations,
    (sum(ifnull(mrr_cents, 0)) OVER same_root)::BIGINT AS group_mrr_cents
FROM rooted
JOIN loaded USING (account_id)
WINDOW same_root AS (PARTITION BY root_account_id)
