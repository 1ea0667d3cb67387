-- uses: ticked
SELECT run_id, part_no, log_offset, input_ts, append_ms, latency_ms FROM ticked
