SELECT auction_id, 10000 * floor(epoch_us(bid_at) / 10000000)::BIGINT AS window_start_ms,
    seller_id, initial_bid, bidder_id, price
FROM auctions JOIN bids USING (auction_id)
WHERE floor(epoch_us(opened_at) / 10000000) = floor(epoch_us(bid_at) / 10000000)
