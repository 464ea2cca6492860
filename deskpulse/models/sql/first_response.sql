-- Each conversation's first human reply and how long it took.
WITH replies AS (
    SELECT * FROM stg_parts WHERE is_message AND is_admin AND created_at IS NOT NULL
), answered AS (
    SELECT
        c.conversation_id,
        c.created_at AS conversation_created_at,
        min(r.created_at) AS first_admin_reply_at,
        first(r.author_id ORDER BY r.created_at, r.part_id NULLS FIRST)
            FILTER (r.author_id IS NOT NULL) AS first_responder_admin_id
    FROM stg_conversations c
    LEFT JOIN replies r USING (conversation_id)
    GROUP BY ALL
), timed AS (
    SELECT
        *,
        (first_admin_reply_at < conversation_created_at) IS TRUE AS is_outbound,
        if(is_outbound, NULL, epoch_ms(first_admin_reply_at) // 1000 - epoch_ms(conversation_created_at) // 1000)
            AS frt_seconds
    FROM answered
)
SELECT
    *,
    frt_seconds / 60 AS frt_minutes,
    coalesce(
        (
            SELECT arg_min(bucket, bound)
            FROM (VALUES
                ('under_1_min', 60), ('under_5_min', 300), ('under_30_min', 1800),
                ('under_2_hours', 7200), ('under_1_day', 86400), ('over_1_day', 'infinity'::DOUBLE)
            ) buckets(bucket, bound)
            WHERE frt_seconds < bound
        ),
        if(is_outbound, 'outbound', 'no_admin_reply')
    ) AS frt_bucket,
    (frt_seconds < 300) IS TRUE AS is_replied_under_5min
FROM timed
