-- uses: records, closings
SELECT run_id, part_no, log_offset, input_ts, closed_ms AS visible_ms,
    closed_ms - input_ts AS latency_ms,
    closed_ms - append_ms AS commit_wait_ms
FROM records JOIN closings USING (run_id, part_no, txn_id)
WHERE outcome = 'commit'
