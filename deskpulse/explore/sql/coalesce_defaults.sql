SELECT conversation_id, count(*) FILTER (part_group = 'Note') AS nb_notes
FROM stg_conversations
LEFT JOIN stg_parts USING (conversation_id)
GROUP BY ALL
