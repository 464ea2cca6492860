SELECT id, _sdc_sequence, [tag ->> 'name' FOR tag IN try_cast(try_cast(tags AS JSON) AS JSON[])] AS tag_names
FROM raw_conversations
