SELECT user_id, epoch_ms(ts::DATE::TIMESTAMP) AS window_start_ms, event_id, value AS top_value,
    count(*) OVER same_day AS n
FROM events
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND NOT isnan(value)
WINDOW same_day AS (PARTITION BY user_id, ts::DATE)
QUALIFY row_number() OVER (same_day ORDER BY value DESC, event_id DESC) = 1
