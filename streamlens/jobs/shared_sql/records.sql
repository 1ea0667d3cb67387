-- The output rows that have a creation time, with their latency until they were appended.
-- uses: decoded_output
SELECT run_id, part_no, log_offset, append_ms, txn_id, input_ts, append_ms - input_ts AS latency_ms
FROM decoded_output
WHERE input_ts IS NOT NULL
