SELECT d.symbol, count(r.symbol) AS rows, max(r.trade_date) AS latest, timezone('UTC', any_value(d.updated_at)) AS updated_at
FROM dim_stock d LEFT JOIN raw_prices r ON r.symbol = d.symbol
WHERE d.symbol NOT IN (SELECT symbol FROM basket)
GROUP BY d.symbol
