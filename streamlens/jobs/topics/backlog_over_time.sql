-- uses: journeys
SELECT run_id, tick_ms, count(*) AS waiting, tick_ms - min(entered_ms) AS oldest_wait_ms
FROM (SELECT *, unnest(range(1000 * ceil(entered_ms / 1000)::BIGINT, left_ms, 1000)) AS tick_ms FROM journeys)
GROUP BY run_id, tick_ms
