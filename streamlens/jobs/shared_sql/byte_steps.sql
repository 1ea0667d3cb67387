-- The change of time and counters between a host's readable snapshots.
-- uses: counted_bytes
SELECT run_id, host, time_ms,
    time_ms - lag(time_ms) OVER by_host AS elapsed_ms,
    rx - lag(rx) OVER by_host AS rx_step,
    tx - lag(tx) OVER by_host AS tx_step
FROM counted_bytes
WHERE rx IS NOT NULL
WINDOW by_host AS (PARTITION BY run_id, host ORDER BY time_ms)
