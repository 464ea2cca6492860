-- Tag spellings beside the commonest spelling of the same topic.
SELECT
    tag_name, count(*) AS nb_conversations,
    first_value(tag_name) OVER same_topic AS usual_name,
    first_value(count(*)) OVER same_topic AS nb_with_usual_name
FROM stg_conversations, unnest(list_distinct(tag_names)) used(tag_name)
GROUP BY tag_name
WINDOW same_topic AS (PARTITION BY trim(lower(nfc_normalize(tag_name)), ' ') ORDER BY count(*) DESC, tag_name)
QUALIFY tag_name <> usual_name
