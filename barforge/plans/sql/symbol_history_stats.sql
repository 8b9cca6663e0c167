SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS rows,
    count(DISTINCT trade_date) AS distinct_dates,
    count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price_rows
FROM raw_prices GROUP BY symbol
