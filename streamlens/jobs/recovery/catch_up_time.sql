-- uses: records, killed
WITH normal AS (
    SELECT run_id, first_kill_ms AS kill_ms,
        (list(latency_ms ORDER BY latency_ms) FILTER (append_ms <= first_kill_ms))
            [(95 * count(*) FILTER (append_ms <= first_kill_ms) + 99) // 100] AS normal_latency
    FROM records JOIN killed USING (run_id)
    GROUP BY run_id, first_kill_ms
),
seconds AS (
    SELECT run_id, second_no, bool_or(is_behind) AS is_slow,
        min(CASE WHEN bool_or(is_behind) THEN second_no END) OVER (PARTITION BY run_id) AS first_slow_second
    FROM (
        SELECT run_id, (append_ms - kill_ms - 1) // 1000 AS second_no,
            2 * count(*) FILTER (latency_ms > normal_latency) > count(*) AS is_behind
        FROM records JOIN normal USING (run_id)
        WHERE append_ms > kill_ms
        GROUP BY run_id, part_no, second_no
    )
    GROUP BY run_id, second_no
)
SELECT run_id, kill_ms, normal_latency, first_slow_second,
    min(second_no) FILTER (NOT is_slow AND second_no > first_slow_second) AS caught_up_second
FROM normal LEFT JOIN seconds USING (run_id)
GROUP BY run_id, kill_ms, normal_latency, first_slow_second
