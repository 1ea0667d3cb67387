-- uses: records, pipelines
WITH pooled AS (
    SELECT array_to_string(texts[1:17] || [''] || texts[19:23], ';') AS setup, system_name,
        count(DISTINCT run_id) AS runs, count(*) AS n, list(latency_ms ORDER BY latency_ms) AS ordered
    FROM records JOIN pipelines USING (run_id)
    GROUP BY setup, system_name
)
SELECT *, p50 - min(p50) OVER same_setup AS p50_overhead, p99 - min(p99) OVER same_setup AS p99_overhead
FROM (
    SELECT * EXCLUDE (ordered), ordered[(50 * n + 99) // 100] AS p50, ordered[(99 * n + 99) // 100] AS p99
    FROM pooled
)
WINDOW same_setup AS (PARTITION BY setup)
QUALIFY count(*) OVER same_setup >= 2
