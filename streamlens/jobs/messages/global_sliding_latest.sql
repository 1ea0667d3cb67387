-- uses: windowed
SELECT window_start_ms, count(*) OVER same_window AS n, input_ts, seq, msg_key,
    CASE WHEN n > 1 THEN ((103183 * msg_key::HUGEINT + 116803) % 400000 + 400000) % 400000 ELSE msg_key END::BIGINT
        AS out_key
FROM windowed
WINDOW same_window AS (PARTITION BY window_start_ms)
QUALIFY row_number() OVER (same_window ORDER BY input_ts DESC, seq DESC, msg_key DESC) = 1
