WITH tracked AS (SELECT * FROM raw_prices WHERE symbol IN (SELECT symbol FROM dim_stock)),
fact AS (
    SELECT *,
        CASE WHEN p IS NULL OR p = 0 OR cu IS NULL THEN NULL
             ELSE CAST(sign(cu - p) * sign(p) * ((2 * abs(cu - p) * 1000000 + abs(p)) // (2 * abs(p))) AS DECIMAL(18,0)) * 0.0001
        END::DECIMAL(10,4) AS daily_return_pct,
        CASE WHEN k < 7 OR n = 0 THEN NULL
             ELSE CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.0001
        END::DECIMAL(14,4) AS ma_7
    FROM (
        SELECT b.*,
            (b.close * 10000)::HUGEINT AS cu,
            (lag(b.close) OVER w * 10000)::HUGEINT AS p,
            sum((b.close * 10000)::HUGEINT) OVER w7 AS s,
            count(b.close) OVER w7 AS n,
            count(*) OVER w7 AS k
        FROM tracked b
        WINDOW w AS (PARTITION BY b.symbol ORDER BY b.trade_date, b.id),
               w7 AS (PARTITION BY b.symbol ORDER BY b.trade_date, b.id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    )
)
SELECT 'raw_prices' AS table_name, 'pk_id' AS constraint_name,
    (SELECT count(*) FROM raw_prices r WHERE r.id IS NULL OR r.id IN (SELECT id FROM raw_prices GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'raw_prices', 'not_null',
    (SELECT count(*) FROM raw_prices WHERE symbol IS NULL OR trade_date IS NULL OR ingested_at IS NULL)
UNION ALL SELECT 'raw_prices', 'unique_key',
    (SELECT count(*) FROM (SELECT 1 FROM raw_prices GROUP BY symbol, trade_date HAVING count(*) > 1))
UNION ALL SELECT 'dim_stock', 'pk_symbol',
    (SELECT count(*) FROM dim_stock d WHERE d.symbol IS NULL OR d.symbol IN (SELECT symbol FROM dim_stock GROUP BY symbol HAVING count(*) > 1))
UNION ALL SELECT 'dim_stock', 'not_null',
    (SELECT count(*) FROM dim_stock WHERE company_name IS NULL OR sector IS NULL OR exchange IS NULL OR updated_at IS NULL)
UNION ALL SELECT 'fact_daily_prices', 'pk',
    (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY symbol, trade_date HAVING count(*) > 1))
UNION ALL SELECT 'fact_daily_prices', 'fk_symbol',
    (SELECT count(*) FROM fact WHERE symbol NOT IN (SELECT symbol FROM dim_stock WHERE symbol IS NOT NULL))
