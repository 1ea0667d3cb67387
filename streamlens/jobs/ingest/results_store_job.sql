SELECT run_id, experiment_id, attempt, config,
    (SELECT count(*) FROM kill_records WHERE run_id = runs.run_id) AS kills,
    (SELECT count(*) FROM offset_polls WHERE run_id = runs.run_id) AS polls,
    (SELECT max(kill_ms) FROM kill_records WHERE run_id = runs.run_id) AS last_kill_ms,
    (SELECT sum(high_offset)::BIGINT FROM offset_polls WHERE run_id = runs.run_id) AS offset_sum
FROM experiment_runs AS runs
