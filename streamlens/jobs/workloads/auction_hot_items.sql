SELECT (floor(epoch_us(bid_at) / 5000000)::BIGINT - back) * 5000 AS window_start_ms, auction_id, count(*) AS n_bids
FROM bids, range(2) AS steps(back)
GROUP BY window_start_ms, auction_id
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY window_start_ms)
