SELECT DISTINCT auction_id, full_name, city, state_code
FROM auctions JOIN persons ON person_id = seller_id
WHERE category = 10 AND state_code IN ('OR', 'ID', 'CA')
