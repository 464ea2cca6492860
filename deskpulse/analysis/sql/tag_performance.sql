-- Effort, speed and dissatisfaction per tag.
SELECT
    tag_name, count(*) AS nb_conversations,
    avg(nb_admin_messages) AS avg_admin_messages,
    100 * avg(is_one_touch::INTEGER) AS pct_one_touch,
    100 * avg(is_replied_under_5min::INTEGER) AS pct_under_5min,
    median(resolution_minutes) AS median_resolution_min,
    count(csat_rating) AS n_csat,
    100 * avg(is_csat_negative::INTEGER) AS pct_csat_negative
FROM inbound_support_conversations, unnest(list_distinct(tag_names)) used(tag_name)
GROUP BY tag_name
