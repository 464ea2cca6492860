SELECT conversation_id, first(author_type ORDER BY created_at, part_id NULLS FIRST)
    FILTER (is_message AND author_type IS NOT NULL AND created_at IS NOT NULL) AS opened_by
FROM stg_parts
GROUP BY ALL
