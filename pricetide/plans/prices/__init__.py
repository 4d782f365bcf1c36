"""Price analytics on the feed: price history, promotions, competitor comparisons and price indexes."""
