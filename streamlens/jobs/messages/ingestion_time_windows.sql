SELECT window_start_ms, count(*) OVER same_window AS n, input_ts, seq, msg_key
FROM (
    SELECT *, (floor(arrival_ms / 100)::BIGINT - back) * 100 AS window_start_ms
    FROM messages, range(10) AS steps(back)
)
WINDOW same_window AS (PARTITION BY window_start_ms)
QUALIFY row_number() OVER (same_window ORDER BY input_ts DESC, seq DESC, msg_key DESC) = 1
