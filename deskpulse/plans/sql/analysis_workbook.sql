-- Rows and control total of each result of the study.
SELECT result, n_rows, ifnull(total, 0)::BIGINT AS total
FROM (
    SELECT 'quality_suite', count(*), sum(failures) FROM quality_suite
    UNION ALL SELECT 'kpi_banner_inbound', count(*), sum(volume) FROM kpi_banner_inbound
    UNION ALL SELECT 'kpi_bands', count(*), sum(nb_first_replied) FROM kpi_bands
    UNION ALL SELECT 'heatmap_matrix', 7, count(conversation_created_at) FROM support_conversations
    UNION ALL SELECT 'frt_distribution', count(*), sum(nb_conversations) FROM frt_distribution
    UNION ALL SELECT 'top_tags', least(count(*), 10), list_sum(max(nb_conversations, 10)) FROM top_tags
    UNION ALL SELECT 'weekly_trend_inbound', count(*), sum(volume) FROM weekly_trend_inbound
    UNION ALL SELECT 'agent_workload', count(*), sum(nb_messages) FROM agent_workload
    UNION ALL SELECT 'tag_share', count(*), sum(n_conv_taggees) FROM tag_share
    UNION ALL SELECT 'weekday_performance', count(*), sum(volume) FROM weekday_performance
    UNION ALL SELECT 'csat_response_rate', count(*), sum(avec_csat) FROM csat_response_rate
    UNION ALL SELECT 'csat_by_frt_bucket', count(*), sum(n_csat) FROM csat_by_frt_bucket
    UNION ALL SELECT 'frt_csat_correlation', count(*), sum(n) FROM frt_csat_correlation
    UNION ALL SELECT 'worst_rated', count(*), sum(nb_admin_messages) FROM worst_rated
) results(result, n_rows, total)
