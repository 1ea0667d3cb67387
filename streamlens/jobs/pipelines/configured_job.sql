-- uses: pipelines, sent
WITH RECURSIVE startable AS (
    SELECT * FROM pipelines
    WHERE parallelism > 0 AND stages > 0 AND size_ms > 0 AND slide_ms > 0 AND keys_per_part > 0
        AND shuffle IN ('true', 'false')
        AND (operator_name = 'map' OR (operator_name = 'window' AND clock <> 'processing'))
),
staged AS (
    SELECT run_id, append_ms, input_ts, seq, keyspace,
        ((103183 * seq::HUGEINT + 116803) % keyspace + keyspace) % keyspace AS msg_key,
        CASE shuffle WHEN 'true' THEN stages - (operator_name = 'window')::INT ELSE 0 END AS stages_left
    FROM sent JOIN startable USING (run_id)
    UNION ALL
    SELECT run_id, append_ms, input_ts, seq, keyspace, (103183 * msg_key + 116803) % keyspace, stages_left - 1
    FROM staged
    WHERE stages_left > 0
),
mapped AS (
    SELECT * REPLACE (msg_key::BIGINT AS msg_key), CASE clock WHEN 'ingestion' THEN append_ms ELSE input_ts END AS at_ms
    FROM staged JOIN startable USING (run_id, keyspace)
    WHERE stages_left = 0
),
in_windows AS (
    SELECT *,
        unnest(range(at_ms - (at_ms % slide_ms + slide_ms) % slide_ms, at_ms - size_ms, -slide_ms)) AS window_start_ms
    FROM mapped
    WHERE operator_name = 'window'
)
SELECT run_id, NULL::BIGINT AS window_start_ms, msg_key, input_ts, seq, 1::BIGINT AS n
FROM mapped
WHERE operator_name = 'map'
UNION ALL
SELECT run_id, window_start_ms, msg_key, input_ts, seq, count(*) OVER same_window
FROM in_windows
WINDOW same_window AS (PARTITION BY run_id, window_start_ms, CASE shuffle WHEN 'true' THEN msg_key END)
QUALIFY row_number() OVER (same_window ORDER BY input_ts DESC, seq DESC) = 1
