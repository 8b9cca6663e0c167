WITH fact AS (SELECT * FROM raw_prices WHERE symbol IN (SELECT symbol FROM dim_stock)),
top AS (SELECT max(trade_date) AS d FROM fact),
presets AS (
    SELECT '1M' AS preset, CAST(d - INTERVAL 1 MONTH AS DATE) AS start FROM top
    UNION ALL SELECT '3M', CAST(d - INTERVAL 3 MONTH AS DATE) FROM top
    UNION ALL SELECT 'YTD', CAST(date_trunc('year', d) AS DATE) FROM top
), ends AS (
    SELECT preset, symbol,
        min((trade_date, id, close)) AS lo,
        max((trade_date, id, close)) AS hi
    FROM fact JOIN presets ON trade_date >= start
    WHERE close IS NOT NULL
    GROUP BY preset, symbol
)
SELECT e.preset, e.symbol, d.company_name,
    lo[1] AS first_date, lo[3] AS first_close, hi[1] AS last_date, hi[3] AS last_close,
    CASE WHEN lo[3] <> 0 THEN CAST(hi[3] - lo[3] AS DOUBLE) / CAST(lo[3] AS DOUBLE) * 100 END AS change_pct
FROM ends e JOIN dim_stock d ON e.symbol = d.symbol
