-- uses: rates
WITH nearby AS (
    SELECT run_id, kill_ms, time_ms, rate
    FROM (SELECT DISTINCT run_id, kill_ms FROM kill_records) JOIN rates USING (run_id)
    WHERE time_ms > kill_ms - 30000 AND time_ms <= kill_ms + 60000
),
baselines AS (
    SELECT run_id, kill_ms, sum(rate) AS total, count(*) AS n FROM nearby WHERE time_ms <= kill_ms GROUP BY ALL
),
dips AS (
    SELECT run_id, kill_ms, rate AS min_rate, time_ms AS min_ms
    FROM nearby
    WHERE time_ms > kill_ms
    QUALIFY row_number() OVER (PARTITION BY run_id, kill_ms ORDER BY rate, time_ms) = 1
),
returns AS (
    SELECT run_id, kill_ms, min(time_ms) - kill_ms AS recovery_ms
    FROM nearby JOIN baselines USING (run_id, kill_ms) JOIN dips USING (run_id, kill_ms)
    WHERE total > 0 AND time_ms >= min_ms AND 10 * rate::HUGEINT * n >= 9 * total
    GROUP BY run_id, kill_ms
)
SELECT run_id, stage_no, subtask, kill_ms, total / n AS baseline, min_rate, min_ms, recovery_ms
FROM kill_records
LEFT JOIN baselines USING (run_id, kill_ms)
LEFT JOIN dips USING (run_id, kill_ms)
LEFT JOIN returns USING (run_id, kill_ms)
