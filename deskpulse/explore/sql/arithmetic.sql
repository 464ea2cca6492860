SELECT conversation_id, nb_messages_total - nb_admin_messages - nb_customer_messages AS nb_other_messages,
    100 * nb_admin_messages / nullif(nb_messages_total, 0) AS pct_by_agents
FROM fct_conversations
