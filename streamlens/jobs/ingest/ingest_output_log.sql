-- uses: decoded_output
SELECT run_id, part_no, log_offset, input_ts, append_ms AS output_ts, append_ms - input_ts AS latency_ms
FROM decoded_output
