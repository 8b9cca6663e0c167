WITH win AS (
    SELECT symbol, arg_max(company_name, position) AS company_name, arg_max(sector, position) AS sector,
        arg_max(exchange, position) AS exchange, count(*) AS entries
    FROM basket GROUP BY symbol
)
SELECT w.symbol,
    CASE WHEN d.symbol IS NULL THEN 'new'
         WHEN w.company_name IS DISTINCT FROM d.company_name OR w.sector IS DISTINCT FROM d.sector
              OR w.exchange IS DISTINCT FROM d.exchange THEN 'changed'
         ELSE 'same' END AS change,
    w.entries
FROM win w LEFT JOIN dim_stock d ON w.symbol = d.symbol
