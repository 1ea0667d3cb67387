-- uses: readings
WITH matched AS (
    SELECT *, regexp_extract(
        subject,
        '^latency\.(?:source_id\.([^./]+)\.)?(?:source_subtask_index\.[0-9]+\.)?'
            || 'operator_id\.([^./]+)\.operator_subtask_index\.([0-9]{1,9})\.latency_([^./]+)$',
        ['source_id', 'operator_id', 'subtask', 'statistic']
    ) AS latency,
    regexp_extract(subject, '^([^./]+)/([0-9]{1,9})$', ['operator_id', 'subtask']) AS rate
    FROM readings
)
SELECT run_id, time_ms, kind, subject,
    CASE kind WHEN 'latency' THEN nullif(latency.source_id, '') END AS source_id,
    nullif(CASE kind WHEN 'latency' THEN latency.operator_id ELSE rate.operator_id END, '') AS operator_id,
    try_cast(CASE kind WHEN 'latency' THEN latency.subtask ELSE rate.subtask END AS INT) AS subtask,
    CASE WHEN kind = 'latency' THEN nullif(latency.statistic, '') WHEN rate.subtask <> '' THEN 'rate' END AS statistic,
    reading
FROM matched
