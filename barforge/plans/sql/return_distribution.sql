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
q AS (
    SELECT company_name, count(*) AS n,
        quantile_cont(daily_return_pct::DOUBLE, 0.25) AS q1,
        quantile_cont(daily_return_pct::DOUBLE, 0.5) AS median,
        quantile_cont(daily_return_pct::DOUBLE, 0.75) AS q3
    FROM sel WHERE daily_return_pct IS NOT NULL GROUP BY company_name
), vals AS (SELECT company_name, daily_return_pct::DOUBLE AS v FROM sel WHERE daily_return_pct IS NOT NULL),
box AS (
    SELECT vals.company_name, vals.v, q.n, q.q1, q.median, q.q3,
        vals.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND vals.v <= q.q3 + 1.5 * (q.q3 - q.q1) AS inside
    FROM vals JOIN q USING (company_name)
)
SELECT company_name, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
    min(v) FILTER (WHERE inside) AS lower_whisker, max(v) FILTER (WHERE inside) AS upper_whisker,
    count(*) FILTER (WHERE NOT inside) AS outliers
FROM box GROUP BY company_name
