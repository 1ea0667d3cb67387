-- uses: rates
WITH steady AS (
    SELECT * FROM rates
    WINDOW in_run AS (PARTITION BY run_id)
    QUALIFY row_number() OVER (in_run ORDER BY time_ms) BETWEEN 9 AND count(*) OVER in_run - 9
),
attempts AS (
    SELECT run_id, experiment_id, count(rate) AS samples, (sum(rate) // nullif(samples, 0))::BIGINT AS run_mean
    FROM experiment_runs LEFT JOIN steady USING (run_id)
    GROUP BY run_id, experiment_id
)
SELECT *, (sum(run_mean) OVER experiment // nullif(count(run_mean) OVER experiment, 0))::BIGINT AS experiment_mean
FROM attempts
WINDOW experiment AS (PARTITION BY experiment_id)
