SELECT run_id, part_no,
    lag(append_ms) OVER (PARTITION BY run_id, part_no ORDER BY append_ms) AS from_ms,
    append_ms AS until_ms,
    append_ms - from_ms AS stall_ms
FROM (SELECT DISTINCT run_id, part_no, append_ms FROM output_log WHERE marker IS NULL)
QUALIFY stall_ms >= 3000
