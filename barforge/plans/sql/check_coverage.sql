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
),
miss AS (SELECT DISTINCT symbol FROM dim_stock WHERE symbol NOT IN (SELECT symbol FROM fact))
SELECT count(*) AS observed, coalesce(list_sort(list(symbol)), []::VARCHAR[]) AS missing, count(*) = 0 AS passed FROM miss
