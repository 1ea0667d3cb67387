SELECT category, count(*) AS n_auctions, avg(price) AS mean_price
FROM (
    SELECT category, max(price) AS price
    FROM auctions JOIN bids USING (auction_id)
    WHERE price IS NOT NULL AND opened_at <= bid_at AND bid_at < expires_at
    GROUP BY auction_id, category
)
GROUP BY category
