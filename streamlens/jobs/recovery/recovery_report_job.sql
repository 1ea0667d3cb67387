-- uses: killed, rates, records
WITH throughput AS (
    SELECT run_id,
        avg(rate) FILTER (first_kill_ms IS NULL OR time_ms <= first_kill_ms) AS rate_before,
        avg(rate) FILTER (time_ms > first_kill_ms) AS rate_after,
        sum(elapsed_ms) FILTER (time_ms > first_kill_ms AND growth = 0) AS idle_ms
    FROM rates LEFT JOIN killed USING (run_id)
    GROUP BY run_id
),
latency AS (
    SELECT run_id,
        avg(latency_ms) FILTER (first_kill_ms IS NULL OR append_ms <= first_kill_ms) AS latency_before,
        max(latency_ms) FILTER (append_ms > first_kill_ms) AS latency_peak
    FROM records LEFT JOIN killed USING (run_id)
    GROUP BY run_id
)
SELECT run_id, coalesce(kills, 0) AS kills, first_kill_ms AS kill_ms, rate_before, rate_after,
    coalesce(idle_ms, 0)::BIGINT AS idle_ms, latency_before, latency_peak
FROM experiment_runs
LEFT JOIN killed USING (run_id)
LEFT JOIN throughput USING (run_id)
LEFT JOIN latency USING (run_id)
