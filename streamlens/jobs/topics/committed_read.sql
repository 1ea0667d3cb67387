-- uses: closings
SELECT DISTINCT run_id, part_no, log_offset, append_ms, payload
FROM output_log LEFT JOIN closings USING (run_id, part_no, txn_id)
WHERE marker IS NULL AND (txn_id IS NULL OR outcome = 'commit')
