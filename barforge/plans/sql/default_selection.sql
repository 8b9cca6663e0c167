SELECT (row_number() OVER (ORDER BY company_name, symbol))::INTEGER AS rank, symbol,
    company_name || ' (' || symbol || ')' AS label
FROM dim_stock ORDER BY company_name, symbol LIMIT 5
