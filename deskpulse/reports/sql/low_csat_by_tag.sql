-- The ten newest badly rated support conversations of every tag.
SELECT
    tag_name,
    row_number() OVER (PARTITION BY tag_name ORDER BY conversation_created_at DESC NULLS LAST, conversation_id)
        AS recency_rank,
    conversation_id, conversation_created_at, csat_rating, csat_remark
FROM support_conversations, unnest(list_distinct(tag_names)) used(tag_name)
WHERE is_csat_negative
QUALIFY recency_rank <= 10
