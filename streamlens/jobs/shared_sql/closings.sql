-- The first marker of each transaction.
SELECT run_id, part_no, txn_id, arg_min(marker, log_offset) AS outcome, arg_min(append_ms, log_offset) AS closed_ms
FROM output_log
WHERE marker IS NOT NULL AND txn_id IS NOT NULL
GROUP BY ALL
