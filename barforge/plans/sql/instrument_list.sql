SELECT (row_number() OVER (ORDER BY company_name, symbol))::INTEGER AS rank, symbol, company_name, sector, exchange,
    company_name || ' (' || symbol || ')' AS label
FROM dim_stock
