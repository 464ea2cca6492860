SELECT conversation_id, waiting_since FROM stg_conversations WHERE is_open IS TRUE AND is_read IS FALSE
