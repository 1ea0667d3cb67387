-- uses: outputs
WITH flagged AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, input_ts, seq ORDER BY append_ms, part_no, log_offset) > 1 AS is_repeat
    FROM outputs
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_repeat) OVER (PARTITION BY run_id, part_no ORDER BY log_offset) AS burst_no
    FROM flagged
)
SELECT run_id, part_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS n,
    max(input_ts) - min(input_ts) AS span_ms
FROM numbered
WHERE is_repeat
GROUP BY run_id, part_no, burst_no
