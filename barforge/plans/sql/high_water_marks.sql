SELECT symbol, max(trade_date) AS latest, count(*) AS rows FROM raw_prices GROUP BY symbol
