-- Conversations and messages per roster member.
SELECT a.admin_id, first_name AS agent, count(DISTINCT conversation_id) AS nb_conv,
    count(m.admin_id) AS nb_messages
FROM support_agents a
LEFT JOIN admin_messages m ON m.admin_id = a.admin_id
GROUP BY ALL
