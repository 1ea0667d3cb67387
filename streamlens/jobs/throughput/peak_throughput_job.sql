-- uses: rates
WITH spans AS (
    SELECT run_id, (time_ms - first_ms - 1) // 20000 AS span,
        floor(favg(1000 * growth / elapsed_ms) + 1e-10)::BIGINT AS mean
    FROM rates
    WHERE growth > 0
    GROUP BY run_id, span
)
SELECT run_id, load_percent, max(mean) AS peak, max(mean) * load_percent / 100 AS test_load
FROM spans, (VALUES (90), (50)) AS loads(load_percent)
WHERE span < 7
GROUP BY run_id, load_percent
