-- The roster, unchanged.
SELECT admin_id, first_name, team, is_active FROM support_agents
