-- uses: pipelines, placed
WITH plans AS (
    SELECT run_id, stages, texts[16] AS kill_type, try_cast(texts[5] AS BIGINT) - 1 AS kill_stage
    FROM pipelines
    WHERE texts[16] IN ('single_kill', 'multi_kill', 'random_kill') AND stages > 0
),
located AS (
    SELECT *, (
        SELECT arg_max(host, seen_ms) FROM placed
        WHERE run_id = kills.run_id AND stage_no = kills.stage_no AND subtask = kills.subtask AND seen_ms <= kill_ms
    ) AS placed_host
    FROM kill_records AS kills
)
SELECT run_id, kill_type,
    CASE kill_type WHEN 'single_kill' THEN 1 ELSE stages END AS planned,
    count(kill_ms) AS recorded,
    count(*) FILTER (
        CASE kill_type WHEN 'single_kill' THEN stage_no <> kill_stage ELSE stage_no NOT BETWEEN 1 AND stages END
    ) AS off_plan,
    count(*) FILTER (host <> placed_host) AS wrong_host,
    recorded = planned AND off_plan = 0 AND wrong_host = 0 AS as_planned
FROM plans LEFT JOIN located USING (run_id)
GROUP BY run_id, kill_type, stages
