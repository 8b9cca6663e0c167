WITH win AS (
    SELECT symbol, arg_max(company_name, position) AS company_name, arg_max(sector, position) AS sector,
        arg_max(exchange, position) AS exchange
    FROM basket GROUP BY symbol
)
SELECT symbol, company_name, sector, exchange, timezone('UTC', updated_at) AS updated_at FROM dim_stock
WHERE symbol NOT IN (SELECT symbol FROM basket)
UNION ALL
SELECT symbol, company_name, sector, exchange, TIMESTAMP '2027-01-01 00:00:00' FROM win
