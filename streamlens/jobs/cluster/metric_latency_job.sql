-- uses: readings
SELECT run_id, time_ms, parts.operator_id AS operator_id, try_cast(parts.subtask AS INT) AS subtask,
    max(reading) FILTER (parts.statistic = 'mean') AS latency_mean,
    max(reading) FILTER (parts.statistic = 'median') AS latency_median,
    max(reading) FILTER (parts.statistic = 'p99') AS latency_p99
FROM (
    SELECT *, regexp_extract(
        subject,
        '\.operator_id\.([^.]+)\.operator_subtask_index\.([0-9]{1,9})\.latency_(mean|median|p99)$',
        ['operator_id', 'subtask', 'statistic']
    ) AS parts
    FROM readings
    WHERE kind = 'latency'
)
WHERE parts.statistic <> ''
GROUP BY 1, 2, 3, 4
