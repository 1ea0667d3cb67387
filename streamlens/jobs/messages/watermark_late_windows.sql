-- uses: windowed
WITH periods AS (
    SELECT floor(arrival_ms / 200) AS period, max(input_ts) AS newest FROM messages GROUP BY ALL
),
watermarks AS (
    SELECT period, (SELECT max(newest) - 1 FROM periods AS earlier WHERE earlier.period < periods.period) AS watermark
    FROM periods
),
judged AS (
    SELECT *, coalesce(window_start_ms + 999 <= watermark, false) AS is_late
    FROM windowed JOIN watermarks ON period = floor(arrival_ms / 200)
)
SELECT window_start_ms,
    count(*) FILTER (NOT is_late) AS kept,
    count(*) FILTER (is_late) AS dropped,
    (max([input_ts, seq]) FILTER (NOT is_late))[1] AS input_ts,
    (max([input_ts, seq]) FILTER (NOT is_late))[2] AS seq,
    window_start_ms + 999 <= (SELECT max(input_ts) - 1 FROM messages) AS closed
FROM judged
GROUP BY window_start_ms
