WITH complete_tracked AS (SELECT * FROM raw_prices WHERE true AND symbol IN (SELECT symbol FROM dim_stock)),
complete AS (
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
        FROM complete_tracked b
        WINDOW w AS (PARTITION BY b.symbol ORDER BY b.trade_date, b.id),
               w7 AS (PARTITION BY b.symbol ORDER BY b.trade_date, b.id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    )
), earlier_tracked AS (SELECT * FROM raw_prices WHERE ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND symbol IN (SELECT symbol FROM dim_stock)),
earlier AS (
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
        FROM earlier_tracked b
        WINDOW w AS (PARTITION BY b.symbol ORDER BY b.trade_date, b.id),
               w7 AS (PARTITION BY b.symbol ORDER BY b.trade_date, b.id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    )
)
SELECT c.id, CASE WHEN e.id IS NULL THEN 'new' ELSE 'changed' END AS change,
    c.symbol, c.trade_date, c.open, c.high, c.low, c.close, c.volume, c.daily_return_pct, c.ma_7
FROM complete c LEFT JOIN earlier e USING (id)
WHERE e.id IS NULL OR c.daily_return_pct IS DISTINCT FROM e.daily_return_pct OR c.ma_7 IS DISTINCT FROM e.ma_7
