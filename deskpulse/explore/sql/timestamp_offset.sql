SELECT id, feedback ->> 'created_at' AS delivered,
    make_timestamp(epoch_us(try_strptime(delivered, '%Y-%m-%dT%H:%M:%S%z'))) AS parsed
FROM delivered_ratings
