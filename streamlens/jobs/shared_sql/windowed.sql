-- Each message in each of its ten windows of creation time.
SELECT messages.*, (floor(input_ts / 100)::BIGINT - back) * 100 AS window_start_ms
FROM messages, range(10) AS steps(back)
