SELECT
    admin_id, first_name,
    (SELECT count(*) FROM fct_conversations WHERE first_support_assignee_id = admin_id) AS nb_picked_up,
    (SELECT count(*) FROM fct_conversations WHERE last_support_assignee_id = admin_id) AS nb_held_last
FROM support_agents
