SELECT person_id, full_name, 10000 * floor(epoch_us(joined_at) / 10000000)::BIGINT AS window_start_ms,
    count(DISTINCT auction_id) AS n_auctions
FROM persons JOIN auctions ON seller_id = person_id
WHERE floor(epoch_us(opened_at) / 10000000) = floor(epoch_us(joined_at) / 10000000)
GROUP BY ALL
