-- uses: described, killed, placed
WITH targets AS (
    SELECT run_id, texts[1]::INT AS query_no, texts[3]::INT AS stage_no, 0 AS subtask
    FROM described
    WHERE len(texts) = 5 AND regexp_full_match(texts[1], '[0-9]{1,9}') AND regexp_full_match(texts[3], '[0-9]{1,9}')
),
hits AS (
    SELECT run_id, stage_no, subtask, kill_ms, host AS killed_host
    FROM kill_records
    QUALIFY row_number() OVER (PARTITION BY run_id, stage_no, subtask ORDER BY kill_ms) = 1
),
audited AS (
    SELECT run_id, query_no, stage_no, coalesce(any_value(kills), 0) AS kills, kill_ms, killed_host,
        arg_max(host, seen_ms) FILTER (seen_ms <= kill_ms) AS placed_host,
        arg_max(host, seen_ms) FILTER (seen_ms > kill_ms) AS final_host
    FROM targets
    LEFT JOIN killed USING (run_id)
    LEFT JOIN hits USING (run_id, stage_no, subtask)
    LEFT JOIN placed USING (run_id, stage_no, subtask)
    GROUP BY run_id, query_no, stage_no, kill_ms, killed_host
)
SELECT *,
    CASE
        WHEN kills = 0 THEN 'no_kill'
        WHEN kill_ms IS NULL THEN 'wrong_task'
        WHEN kills > 1 THEN 'extra_kills'
        WHEN killed_host = placed_host THEN 'ok'
        WHEN killed_host <> placed_host THEN 'wrong_host'
        ELSE 'unverified'
    END AS verdict
FROM audited
