-- uses: closings
SELECT run_id, part_no, txn_id,
    count(DISTINCT log_offset) FILTER (marker IS NULL) AS records,
    coalesce(closings.outcome, 'open') AS outcome,
    min(append_ms) FILTER (marker IS NULL) AS opened_ms,
    closed_ms,
    closed_ms - opened_ms AS duration_ms
FROM output_log LEFT JOIN closings USING (run_id, part_no, txn_id)
WHERE txn_id IS NOT NULL
GROUP BY run_id, part_no, txn_id, closings.outcome, closed_ms
