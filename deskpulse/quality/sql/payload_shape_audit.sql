-- The embedded payloads of all raw rows, by shape and keys.
WITH cells AS (
    SELECT unnest(['assignee', 'conversation_rating', 'tags']) AS column_name,
        unnest([assignee, conversation_rating, tags]) AS cell
    FROM raw_conversations
    UNION ALL
    SELECT unnest(['author', 'assigned_to']), unnest([author, assigned_to])
    FROM raw_conversation_events
), parsed AS (
    SELECT *, try_cast(cell AS JSON) AS document, json_type(document) AS kind FROM cells
)
SELECT
    column_name,
    CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN kind IN ('OBJECT', 'ARRAY') THEN lower(kind)
        WHEN kind = 'NULL' THEN 'json_null'
        WHEN kind IS NOT NULL THEN 'scalar'
        WHEN starts_with(cell, '{''') THEN 'dict_text'
        ELSE 'malformed'
    END AS shape,
    coalesce(array_to_string(list_sort(list_distinct(json_keys(document))), ','), '') AS key_names,
    count(*) AS n_rows,
    max(strlen(cell)) AS max_bytes
FROM parsed
GROUP BY ALL
