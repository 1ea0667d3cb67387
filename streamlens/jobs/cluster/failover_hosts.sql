-- uses: placed
SELECT kills.run_id, kills.stage_no, kills.subtask, kill_ms, kills.host AS old_host, placed.host AS new_host, seen_ms,
    placed.host <> kills.host AS moved
FROM kill_records AS kills
LEFT JOIN placed
    ON placed.run_id = kills.run_id AND placed.stage_no = kills.stage_no AND placed.subtask = kills.subtask
    AND seen_ms > kill_ms
QUALIFY row_number() OVER (PARTITION BY kills.run_id, kills.stage_no, kills.subtask, kill_ms ORDER BY seen_ms) = 1
