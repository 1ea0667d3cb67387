-- uses: records, killed
WITH phases AS (
    SELECT run_id,
        CASE
            WHEN first_kill_ms IS NULL OR append_ms <= first_kill_ms THEN 'before'
            WHEN append_ms <= last_kill_ms + 30000 THEN 'recovery'
            ELSE 'after'
        END AS phase,
        count(*) AS n, avg(latency_ms) AS mean_latency, list(latency_ms ORDER BY latency_ms) AS ordered
    FROM records LEFT JOIN killed USING (run_id)
    GROUP BY run_id, phase
)
SELECT run_id, phase, n, mean_latency,
    ordered[(50 * n + 99) // 100] AS p50, ordered[(99 * n + 99) // 100] AS p99, ordered[n] AS max_latency
FROM phases
