-- uses: byte_steps
SELECT run_id, host, time_ms,
    CASE WHEN rx_step >= 0 THEN 1000 * rx_step::DOUBLE / elapsed_ms END AS rx_rate,
    CASE WHEN tx_step >= 0 THEN 1000 * tx_step::DOUBLE / elapsed_ms END AS tx_rate
FROM byte_steps
