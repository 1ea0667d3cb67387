-- The runs with a kill.
SELECT run_id, count(*) AS kills, min(kill_ms) AS first_kill_ms, max(kill_ms) AS last_kill_ms
FROM kill_records
GROUP BY run_id
