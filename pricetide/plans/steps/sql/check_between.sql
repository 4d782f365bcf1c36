SELECT * FROM price_feed WHERE sale_price < 0 OR sale_price > 10000 OR isnan(sale_price)
