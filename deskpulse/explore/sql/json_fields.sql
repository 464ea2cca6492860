SELECT id, feedback ->> 'remark' AS remark, feedback -> 'teammate' ->> 'id' AS teammate_id FROM delivered_ratings
