WITH tracked AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS copies
    FROM raw_prices WHERE symbol IN (SELECT symbol FROM dim_stock)
), tagged AS (
    SELECT id, symbol, trade_date, open, high, low, close,
        list_filter([
            CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'no_null_ohlc' END,
            CASE WHEN high < low THEN 'high_low_sanity' END,
            CASE WHEN copies > 1 THEN 'no_duplicate_rows' END
        ], lambda x: x IS NOT NULL) AS rules
    FROM tracked
)
SELECT * FROM tagged WHERE len(rules) > 0
