SELECT run_id, 1000 * floor(append_ms / 1000)::BIGINT AS second_ms,
    count(*) FILTER (is_input) AS records_in,
    count(*) FILTER (NOT is_input) AS records_out
FROM (
    SELECT run_id, part_no, log_offset, append_ms, true AS is_input FROM input_log
    UNION
    SELECT run_id, part_no, log_offset, append_ms, false FROM output_log WHERE marker IS NULL
)
GROUP BY run_id, second_ms
