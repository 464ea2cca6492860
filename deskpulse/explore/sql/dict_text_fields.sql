SELECT
    regexp_extract_all(assigned_to, $$'type':\s*'([^']+)'$$, 1)[1] AS target_type,
    regexp_extract_all(assigned_to, $$'id':\s*'([^']+)'$$, 1)[1] AS target_id,
    count(*) AS n_rows
FROM raw_conversation_events
GROUP BY ALL
