SELECT conversation_id, max(is_snooze) AS was_snoozed, max(is_bot) AS had_bot FROM stg_parts GROUP BY ALL
