-- The highest-ranked raw row of each conversation.
SELECT DISTINCT ON (id) *
FROM raw_conversations
WHERE id IS NOT NULL
ORDER BY id, updated_at DESC, _sdc_sequence DESC, created_at DESC, waiting_since DESC, snoozed_until DESC,
    state DESC, is_open DESC, is_read DESC, priority DESC, assignee DESC, conversation_rating DESC,
    tags DESC, _sdc_batched_at DESC
