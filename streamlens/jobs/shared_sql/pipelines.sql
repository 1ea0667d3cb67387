-- The runs of the configurable job.
-- uses: described
SELECT run_id, start_ms, texts,
    numbers[1] AS checkpoint_ms, numbers[2] AS state_bytes, numbers[3] AS parallelism, numbers[4] AS stages,
    numbers[7] AS size_ms, numbers[8] AS slide_ms, texts[10] AS operator_name, texts[11] AS transactional,
    texts[12] AS clock, texts[18] AS system_name, texts[19] AS shuffle, texts[20] AS graph_only,
    numbers[21] AS rate, numbers[23] AS keys_per_part, numbers[3]::HUGEINT * numbers[23] AS keyspace
FROM described
WHERE len(texts) = 23
