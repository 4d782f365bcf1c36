SELECT * FROM price_feed
