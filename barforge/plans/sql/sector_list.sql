SELECT (row_number() OVER (ORDER BY sector))::INTEGER AS rank, sector FROM (SELECT DISTINCT sector FROM dim_stock)
