-- The total growth and truncated rate of each topic at every poll time but its first.
-- uses: grown
SELECT *, (1000 * growth // elapsed_ms)::BIGINT AS rate
FROM (
    SELECT run_id, topic, time_ms, sum(growth) AS growth,
        time_ms - lag(time_ms) OVER (PARTITION BY run_id, topic ORDER BY time_ms) AS elapsed_ms,
        min(time_ms) OVER (PARTITION BY run_id, topic) AS first_ms
    FROM grown
    GROUP BY run_id, topic, time_ms
)
WHERE elapsed_ms IS NOT NULL
