-- The lowest task on each host at its run's first look at the job.
-- uses: placed
SELECT run_id, host, stage_no, subtask
FROM placed
WHERE seen_ms = (SELECT min(time_ms) FROM probes WHERE kind = 'job' AND probes.run_id = placed.run_id)
QUALIFY row_number() OVER (PARTITION BY run_id, host ORDER BY stage_no, subtask) = 1
