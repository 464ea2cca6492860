SELECT id, waiting_since AS delivered,
    try_cast(regexp_extract(delivered, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) Z$', 1) AS TIMESTAMP) AS parsed
FROM raw_conversations
WHERE waiting_since IS NOT NULL
