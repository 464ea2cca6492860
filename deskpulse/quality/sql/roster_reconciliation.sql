-- The roster against the admins who write and get assigned.
WITH activity AS (
    SELECT admin_id, sent_at AS seen_at, 'message' AS kind FROM admin_messages
    UNION ALL
    SELECT assigned_to_id, created_at, 'assignment' FROM stg_parts WHERE is_assignment AND assigned_to_type = 'admin'
)
SELECT
    admin_id, first_name AS agent,
    CASE WHEN first_name IS NULL THEN 'unlisted' WHEN count(kind) = 0 THEN 'idle' ELSE 'seen' END AS status,
    count(*) FILTER (kind = 'message') AS nb_messages,
    count(*) FILTER (kind = 'assignment') AS nb_assignments,
    min(seen_at) AS first_seen_at,
    max(seen_at) AS last_seen_at
FROM support_agents
FULL JOIN activity USING (admin_id)
WHERE admin_id IS NOT NULL
GROUP BY admin_id, first_name
