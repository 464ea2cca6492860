-- The fifteen most used tags of support conversations.
SELECT tag_name, count(*) AS nb_conversations
FROM support_conversations, unnest(tag_names) used(tag_name)
GROUP BY ALL
ORDER BY nb_conversations DESC, tag_name NULLS LAST
LIMIT 15
