SELECT position, symbol, company_name, sector, exchange FROM basket
