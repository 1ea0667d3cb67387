-- uses: killed
WITH aftermath AS (
    SELECT run_id, part_no, time_ms, high_offset
    FROM offset_polls JOIN killed USING (run_id)
    WHERE topic = 'benchmark-output' AND time_ms BETWEEN first_kill_ms AND first_kill_ms + 30000
),
standstills AS (
    SELECT run_id, part_no, max(later.time_ms - earlier.time_ms) AS held_ms
    FROM aftermath AS earlier JOIN aftermath AS later USING (run_id, part_no, high_offset)
    GROUP BY ALL
)
SELECT run_id, count(*) AS n_parts, count(*) FILTER (held_ms >= 2000) AS stalled, max(held_ms) AS longest_ms,
    CASE stalled WHEN 0 THEN 'none' WHEN n_parts THEN 'all' ELSE 'some' END AS spread
FROM standstills
GROUP BY run_id
