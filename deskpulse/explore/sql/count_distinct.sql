SELECT author_type, count(DISTINCT author_id) AS nb_authors, count(DISTINCT conversation_id) AS nb_conversations
FROM stg_parts
GROUP BY ALL
