SELECT 'raw_conversations' AS table_name, count(*) AS n_rows FROM raw_conversations
UNION ALL SELECT 'raw_conversation_events', count(*) FROM raw_conversation_events
UNION ALL SELECT 'stg_conversations', count(*) FROM stg_conversations
UNION ALL SELECT 'stg_parts', count(*) FROM stg_parts
