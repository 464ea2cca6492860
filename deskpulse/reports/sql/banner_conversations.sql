-- Support conversations of the newest week and of the week before it.
SELECT *, if(conversation_created_week = newest, 'S-1', 'S-2') AS label
FROM (SELECT *, max(conversation_created_week) OVER () AS newest FROM support_conversations)
WHERE newest - conversation_created_week <= 7
