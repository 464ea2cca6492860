SELECT conversation_id, unnest(tag_names) AS tag_name FROM stg_conversations
