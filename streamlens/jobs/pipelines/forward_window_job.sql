-- uses: sent
SELECT run_id, window_start_ms, count(*) OVER same_window AS n, input_ts, seq,
    CASE WHEN n > 1 THEN key_2 ELSE key_1 END AS out_key
FROM (
    SELECT *, input_ts - (input_ts % 100 + 100) % 100 - 100 * back AS window_start_ms
    FROM sent, range(10) AS steps(back)
)
WINDOW same_window AS (PARTITION BY run_id, window_start_ms)
QUALIFY row_number() OVER (same_window ORDER BY input_ts DESC, seq DESC) = 1
