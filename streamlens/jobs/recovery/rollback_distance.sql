-- uses: checkpointed
SELECT kills.run_id, kill_ms, checkpoint_no, size_bytes, kill_ms - started_ms AS rollback_ms
FROM (SELECT DISTINCT run_id, kill_ms FROM kill_records) AS kills
LEFT JOIN checkpointed
    ON checkpointed.run_id = kills.run_id AND outcome = 'completed' AND started_ms + duration_ms <= kill_ms
QUALIFY row_number() OVER (
    PARTITION BY kills.run_id, kill_ms ORDER BY started_ms + duration_ms DESC, checkpoint_no DESC
) = 1
