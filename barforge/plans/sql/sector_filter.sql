SELECT symbol, company_name, sector, exchange FROM dim_stock WHERE sector IN (SELECT DISTINCT sector FROM dim_stock)
