SELECT id, symbol, trade_date FROM raw_prices WHERE symbol IN (SELECT symbol FROM dim_stock)
