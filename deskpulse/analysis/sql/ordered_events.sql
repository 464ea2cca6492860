-- Events that can be placed in their conversation, numbered in order.
SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, part_id) AS event_no
FROM stg_parts
WHERE part_id IS NOT NULL AND conversation_id IS NOT NULL AND created_at IS NOT NULL
