WITH hwm AS (SELECT symbol, max(trade_date) AS hwm FROM raw_prices GROUP BY symbol),
plan AS (
    SELECT b.symbol,
        coalesce(h.hwm + 1, DATE '2026-12-31' - 365) AS start_date,
        DATE '2026-12-31' AS end_date,
        CASE WHEN coalesce(h.hwm + 1, DATE '2026-12-31' - 365) > DATE '2026-12-31' THEN 'up_to_date'
             WHEN h.hwm IS NULL THEN 'backfill' ELSE 'incremental' END AS mode
    FROM (SELECT DISTINCT symbol FROM basket) b LEFT JOIN hwm h USING (symbol)
)
SELECT * FROM plan
