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
), picks AS (
    SELECT symbol FROM dim_stock ORDER BY company_name, symbol LIMIT 5
), sel AS (
    SELECT f.symbol, d.company_name, d.sector, f.trade_date, f.open, f.high, f.low, f.close, f.volume,
        f.daily_return_pct, f.ma_7
    FROM fact f JOIN dim_stock d ON f.symbol = d.symbol
    WHERE f.symbol IN (SELECT symbol FROM picks)
),
k AS (
    SELECT count(DISTINCT symbol) AS tickers_shown,
        sum((daily_return_pct * 10000)::HUGEINT) AS s, count(daily_return_pct) AS n, max(trade_date) AS latest_trade_date
    FROM sel
), t AS (
    SELECT *, CASE WHEN n > 0 THEN (2 * abs(s) + 100 * n) // (200 * n) END AS units FROM k
)
SELECT tickers_shown, CASE WHEN n > 0 THEN s::DOUBLE / 10000 / n END AS avg_return,
    CASE WHEN n = 0 THEN '—'
         ELSE (CASE WHEN s < 0 AND units > 0 THEN '-' ELSE '' END) || (units // 100)::VARCHAR || '.'
              || lpad((units % 100)::VARCHAR, 2, '0') || '%' END AS avg_text,
    latest_trade_date
FROM t
