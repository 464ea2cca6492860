SELECT id, updated_at, _sdc_sequence, state FROM current_conversation_versions
