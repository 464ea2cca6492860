SELECT conversation_id, last(author_id ORDER BY created_at, part_id NULLS FIRST)
    FILTER (is_close AND author_id IS NOT NULL AND created_at IS NOT NULL) AS closed_by_id
FROM stg_parts
GROUP BY ALL
