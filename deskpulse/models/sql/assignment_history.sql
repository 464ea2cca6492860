-- Assignment counts and the first and last support assignee of each assigned conversation.
WITH flagged AS (
    SELECT *, assigned_to_id IN (SELECT admin_id FROM support_agents) AS on_roster
    FROM stg_parts
    WHERE is_assignment AND assigned_to_id IS NOT NULL
), listed AS (
    SELECT
        conversation_id,
        count(DISTINCT part_id) AS nb_assignments,
        count(DISTINCT assigned_to_id) AS nb_distinct_assignees,
        count(*) FILTER (on_roster) AS nb_support_assignments,
        list({'who': assigned_to_id, 'since': created_at} ORDER BY created_at, part_id NULLS FIRST)
            FILTER (on_roster AND created_at IS NOT NULL AND conversation_id IS NOT NULL) AS holders
    FROM flagged
    GROUP BY conversation_id
)
SELECT
    * EXCLUDE (holders),
    nb_support_assignments > 0 AS is_handled_by_support,
    holders[1].who AS first_support_assignee_id,
    holders[1].since AS first_support_assigned_at,
    holders[-1].who AS last_support_assignee_id,
    holders[-1].since AS last_support_assigned_at
FROM listed
