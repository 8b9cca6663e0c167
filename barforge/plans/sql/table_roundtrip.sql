SELECT symbol, company_name, sector, exchange, timezone('UTC', updated_at) AS updated_at FROM dim_stock WHERE exchange = 'NSE'
