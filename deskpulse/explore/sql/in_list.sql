SELECT part_id, conversation_id, part_group, created_at
FROM stg_parts
WHERE part_group = 'Open' OR is_snooze OR is_close
