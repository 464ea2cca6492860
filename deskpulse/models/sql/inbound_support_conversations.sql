-- Support conversations that the customer started.
SELECT * FROM support_conversations WHERE NOT is_outbound
