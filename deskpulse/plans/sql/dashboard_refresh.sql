-- Every numeric cell of the six panels.
SELECT panel, row_key, cell.key AS metric, cell.value::DOUBLE AS value
FROM (
    SELECT 'kpi_banner', label, to_json(p) FROM kpi_banner p
    UNION ALL SELECT 'agent_scorecard', admin_id, to_json(p) FROM agent_scorecard p
    UNION ALL SELECT 'recent_heatmap', day_iso || ':' || hour, to_json(p) FROM recent_heatmap p
    UNION ALL SELECT 'weekly_trend', conversation_created_week::VARCHAR, to_json(p) FROM weekly_trend p
    UNION ALL SELECT 'frt_distribution', frt_bucket, to_json(p) FROM frt_distribution p
    UNION ALL SELECT 'top_tags', tag_name, to_json(p) FROM top_tags p
) panels(panel, row_key, cells), json_each(cells) cell
WHERE regexp_matches(cell.key, '^(volume|nb_|pct|median_|avg_)')
