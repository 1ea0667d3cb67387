-- uses: counted_bytes, first_placed
SELECT run_id, host, time_ms, coalesce('network-' || stage_no || '-' || subtask, 'network-standby-' || host) AS series,
    rx, tx
FROM counted_bytes LEFT JOIN first_placed USING (run_id, host)
