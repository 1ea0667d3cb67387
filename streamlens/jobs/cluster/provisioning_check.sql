-- uses: pipelines
WITH looks AS (
    SELECT run_id, time_ms, count(DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g')) AS alive
    FROM (SELECT *, unnest(string_split(reply, chr(10))) AS line FROM probes WHERE kind = 'workers')
    WHERE regexp_matches(line, '\S')
    GROUP BY run_id, time_ms
)
SELECT run_id, 2 * parallelism * (stages + 2) AS needed, arg_min(alive, time_ms) AS at_start, min(alive) AS fewest,
    at_start >= needed AS enough
FROM pipelines JOIN looks USING (run_id)
WHERE parallelism > 0 AND stages > 0
GROUP BY run_id, parallelism, stages
