-- Display labels of the first-response buckets.
SELECT * FROM (VALUES
    ('under_1_min', '<1min'), ('under_5_min', '1-5min'), ('under_30_min', '5-30min'),
    ('under_2_hours', '30min-2h'), ('under_1_day', '2-24h'), ('over_1_day', '>24h'),
    ('no_admin_reply', 'sans rép.'), ('outbound', 'outbound')
) shown(frt_bucket, label)
