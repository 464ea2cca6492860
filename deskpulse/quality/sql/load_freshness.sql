-- Volume, repeats, new ids and lateness per raw table and load day.
WITH delivered AS (
    SELECT 'raw_conversations' AS table_name, id, updated_at, _sdc_batched_at, to_json(r) AS whole_row
    FROM raw_conversations r
    UNION ALL
    SELECT 'raw_conversation_events', id, updated_at, _sdc_batched_at, to_json(r)
    FROM raw_conversation_events r
), dated AS (
    SELECT
        *,
        _sdc_batched_at::DATE AS load_date,
        min(load_date) OVER (PARTITION BY table_name, id) AS debut,
        try_cast(regexp_extract(updated_at, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) Z$', 1) AS TIMESTAMP) AS edited,
        floor((epoch_us(_sdc_batched_at) - epoch_us(edited)) / 1000)::BIGINT AS lag_ms
    FROM delivered
)
SELECT
    table_name, load_date,
    count(*) AS n_rows,
    count(*) - count(DISTINCT whole_row) AS n_repeats,
    count(*) - count(id) AS n_null_ids,
    count(DISTINCT id) FILTER (load_date = debut) AS n_new_ids,
    count(*) FILTER (lag_ms > 86400000) AS n_late,
    max(lag_ms) AS max_lag_ms
FROM dated
GROUP BY ALL
