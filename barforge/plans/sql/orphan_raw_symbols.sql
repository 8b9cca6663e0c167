SELECT symbol, count(*) AS rows, max(trade_date) AS latest FROM raw_prices
WHERE symbol NOT IN (SELECT symbol FROM dim_stock) GROUP BY symbol
