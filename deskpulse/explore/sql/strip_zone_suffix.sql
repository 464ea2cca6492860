SELECT id, _sdc_sequence, regexp_replace(updated_at, ' Z', '', 'g') AS updated_at FROM raw_conversations
