-- uses: rates, killed
SELECT experiment_id, second_no, count(*) AS runs, min(level) AS min_rate, avg(level) AS mean_rate,
    max(level) AS max_rate
FROM (
    SELECT experiment_id, floor((time_ms - first_kill_ms) / 1000)::BIGINT AS second_no, avg(rate) AS level
    FROM rates JOIN killed USING (run_id) JOIN experiment_runs USING (run_id)
    GROUP BY run_id, experiment_id, second_no
)
GROUP BY experiment_id, second_no
