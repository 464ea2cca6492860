-- Conversations that were assigned to a roster member at least once.
SELECT * FROM fct_conversations WHERE is_handled_by_support
