-- The rating cell of every raw row that has one; null where it is malformed.
SELECT id, try_cast(conversation_rating AS JSON) AS feedback
FROM raw_conversations
WHERE conversation_rating IS NOT NULL
