SELECT count(*) AS volume, count(csat_rating) AS nb_rated, sum(len(tag_names))::BIGINT AS nb_tags
FROM stg_conversations
