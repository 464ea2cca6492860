-- The highest-ranked raw row of each event; rows without an id count as one event.
SELECT DISTINCT ON (id) *
FROM raw_conversation_events
ORDER BY id, updated_at DESC, _sdc_sequence DESC, conversation_id DESC, created_at DESC, notified_at DESC,
    conversation_created_at DESC, part_group DESC, author DESC, assigned_to DESC, _sdc_batched_at DESC
