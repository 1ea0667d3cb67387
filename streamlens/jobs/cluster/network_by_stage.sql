-- uses: byte_steps, first_placed
SELECT run_id, coalesce(stage_no, -1) AS stage_no, count(DISTINCT host) AS hosts,
    sum(greatest(rx_step, 0))::BIGINT AS rx_bytes,
    sum(greatest(tx_step, 0))::BIGINT AS tx_bytes
FROM byte_steps LEFT JOIN first_placed USING (run_id, host)
GROUP BY 1, 2
