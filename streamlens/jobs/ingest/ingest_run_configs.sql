-- uses: described
WITH typed AS (
    SELECT run_id, texts, numbers, len(texts)::INT AS n_fields,
        [CASE field WHEN 'true' THEN true WHEN 'false' THEN false END FOR field IN texts] AS flags,
        [try_cast(regexp_extract(field, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) FOR field IN texts] AS decimals,
        [
            try_cast(try_cast(regexp_extract(field, '^(-?[0-9]+(\.[0-9]{1,3}|$))[0-9]*$', 1) AS DECIMAL(30, 3)) * 1000
                AS BIGINT)
            FOR field IN texts
        ] AS milliseconds
    FROM described
),
layouts AS (
    SELECT run_id, n_fields,
        list_count(numbers[1:8] || numbers[13:15] || numbers[17:17] || numbers[21:23]) = 15
            AND list_count([flags[11], flags[19], flags[20]]) = 3 AND decimals[9] IS NOT NULL AS valid,
        numbers[1] AS checkpoint_ms, numbers[2] AS state_bytes, numbers[3] AS parallelism, numbers[4] AS stages,
        numbers[5] - 1 AS kill_stage, numbers[6] AS sleep_loops, numbers[7] AS window_ms, numbers[8] AS slide_ms,
        decimals[9] AS access_share, texts[10] AS operator_name, flags[11] AS transactional, texts[12] AS clock,
        numbers[13] AS tracking_ms, numbers[14] AS watermark_ms, numbers[15] AS sharing_depth, texts[16] AS kill_type,
        numbers[17] AS attempts, texts[18] AS system_name, flags[19] AS shuffle, flags[20] AS graph_only,
        numbers[21] AS rate, numbers[22] AS timer_ms, numbers[23] AS keys_per_part
    FROM typed WHERE n_fields = 23
    UNION ALL BY NAME
    SELECT run_id, n_fields, list_count(numbers) = 5 AS valid,
        numbers[1] AS query_no, numbers[2] AS parallelism, numbers[3] AS kill_stage, numbers[4] AS rate,
        numbers[5] AS attempts
    FROM typed WHERE n_fields = 5
    UNION ALL BY NAME
    SELECT run_id, n_fields,
        list_count(numbers[1:6] || milliseconds[7:8] || [numbers[10], numbers[13]]) = 10
            AND list_count([flags[9], flags[14]]) = 2 AS valid,
        numbers[1] AS checkpoint_ms, numbers[2] AS state_bytes, numbers[3] AS parallelism, numbers[4] AS stages,
        numbers[5] AS kill_stage, numbers[6] AS sleep_loops, milliseconds[7] AS window_ms, milliseconds[8] AS slide_ms,
        flags[9] AS access_on, numbers[10] AS fragment_bytes, texts[11] AS job_name, texts[12] AS kill_type,
        numbers[13] AS attempts, flags[14] AS measure_latency
    FROM typed WHERE n_fields = 14
    UNION ALL BY NAME
    SELECT run_id, n_fields, false AS valid FROM typed WHERE n_fields IS NULL OR n_fields NOT IN (5, 14, 23)
)
SELECT * FROM layouts
