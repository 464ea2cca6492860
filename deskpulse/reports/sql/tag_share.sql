-- Uses of the billing tag against all support conversations.
SELECT
    'billing' AS sujet,
    ifnull(sum(len([name FOR name IN tag_names IF name = 'billing'])), 0)::BIGINT AS n_conv_taggees,
    count(*) AS total_support,
    round(1000 * n_conv_taggees / nullif(total_support, 0)) / 10 AS pct_du_total
FROM support_conversations
