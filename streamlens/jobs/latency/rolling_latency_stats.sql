-- uses: records
SELECT run_id, part_no, log_offset,
    len(history)::INT AS n,
    (list_sum(history) // n)::BIGINT AS latency_mean,
    (history[(n + 1) // 2] + history[n // 2 + 1]) // 2 AS latency_median,
    history[-1] AS latency_p99
FROM (
    SELECT *,
        list_sort(list(latency_ms) OVER (PARTITION BY run_id, part_no ORDER BY log_offset ROWS 9 PRECEDING)) AS history
    FROM records
)
