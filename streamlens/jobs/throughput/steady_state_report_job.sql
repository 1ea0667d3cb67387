-- uses: rates, ticked
WITH throughputs AS (
    SELECT run_id, count(*) AS n_rates, (sum(rate) // count(*))::BIGINT AS throughput
    FROM (
        SELECT * FROM rates
        WINDOW in_run AS (PARTITION BY run_id)
        QUALIFY row_number() OVER (in_run ORDER BY time_ms) BETWEEN 9 AND count(*) OVER in_run - 9
    )
    GROUP BY run_id
),
latencies AS (
    SELECT run_id, count(*) AS n_samples, (sum(latency_ms) // count(*))::BIGINT AS latency
    FROM (SELECT * FROM ticked QUALIFY sample_no BETWEEN 9 AND count(*) OVER (PARTITION BY run_id, part_no) - 9)
    GROUP BY run_id
)
SELECT run_id, coalesce(n_rates, 0) AS n_rates, throughput, coalesce(n_samples, 0) AS n_samples, latency
FROM experiment_runs LEFT JOIN throughputs USING (run_id) LEFT JOIN latencies USING (run_id)
