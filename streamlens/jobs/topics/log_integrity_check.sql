WITH both_logs AS (
    SELECT 'input' AS log_name, * FROM input_log
    UNION ALL BY NAME
    SELECT 'output' AS log_name, * FROM output_log
),
per_offset AS (
    SELECT log_name, run_id, part_no, count(*) AS copies,
        bool_or(marker IS NULL AND coalesce(payload, '') = '') AS is_empty,
        log_offset - 1 - lag(log_offset) OVER (PARTITION BY log_name, run_id, part_no ORDER BY log_offset) AS gap
    FROM both_logs
    GROUP BY log_name, run_id, part_no, log_offset
)
SELECT log_name, run_id, part_no,
    count(*) AS offsets,
    sum(copies - 1)::BIGINT AS repeats,
    coalesce(sum(gap), 0)::BIGINT AS missing,
    count(*) FILTER (gap > 0) AS holes,
    count(*) FILTER (is_empty) AS empty_payloads,
    count(*) / sum(count(*)) OVER (PARTITION BY log_name, run_id) AS run_share
FROM per_offset
GROUP BY log_name, run_id, part_no
