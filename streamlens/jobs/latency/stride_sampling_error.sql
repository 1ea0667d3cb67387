-- uses: records, output_partitions
SELECT run_id, resolution,
    count(*) FILTER (sampled) AS samples,
    avg(latency_ms) FILTER (sampled) AS sample_mean,
    max(latency_ms) FILTER (sampled) AS sample_max,
    avg(latency_ms) AS full_mean,
    max(latency_ms) AS full_max
FROM (
    SELECT *, (log_offset - first_offset) % (resolution + 1) = resolution AS sampled
    FROM records JOIN output_partitions USING (run_id, part_no), (VALUES (2), (201), (10000)) AS strides(resolution)
)
GROUP BY run_id, resolution
