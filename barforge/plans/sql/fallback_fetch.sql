WITH v AS (
    SELECT * FROM vendor_bars
    QUALIFY row_number() OVER (PARTITION BY reply_id, row_no ORDER BY received_at) = 1
), c AS (
    SELECT reply_id, row_no, symbol, received_at, vendor_date,
        (vendor_open IS NOT NULL AND NOT isnan(vendor_open)
         AND vendor_high IS NOT NULL AND NOT isnan(vendor_high)
         AND vendor_low IS NOT NULL AND NOT isnan(vendor_low)
         AND vendor_close IS NOT NULL AND NOT isnan(vendor_close)) AS complete,
        try_strptime(regexp_extract(vendor_date, '^(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS trade_date,
        try_cast(vendor_open AS DECIMAL(14,4)) AS open,
        try_cast(vendor_high AS DECIMAL(14,4)) AS high,
        try_cast(vendor_low AS DECIMAL(14,4)) AS low,
        try_cast(vendor_close AS DECIMAL(14,4)) AS close,
        try_cast(trunc(vendor_volume) AS BIGINT) AS volume,
        (vendor_volume IS NULL OR isnan(vendor_volume)) AS volume_missing
    FROM v
), r AS (
    SELECT reply_id,
        any_value(symbol) AS symbol,
        count(*) AS rows,
        count(*) FILTER (WHERE NOT complete) AS partial_dropped,
        count(*) FILTER (WHERE complete) AS complete_rows,
        coalesce(bool_or(complete AND (volume_missing OR volume IS NULL)), false) AS bad_volume,
        coalesce(bool_or(complete AND (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL)), false) AS overflow,
        max(received_at) AS received_at
    FROM c GROUP BY reply_id
), rs AS (
    SELECT reply_id, symbol, rows, partial_dropped, complete_rows, received_at,
        CASE WHEN bad_volume OR overflow THEN 'failed' WHEN complete_rows = 0 THEN 'empty' ELSE 'loaded' END AS status,
        CASE WHEN bad_volume THEN 'bad_volume' WHEN overflow THEN 'price_overflow' END AS reason
    FROM r
), nb AS (
    SELECT c.reply_id, c.row_no, c.symbol, c.received_at, c.trade_date, c.open, c.high, c.low, c.close, c.volume
    FROM c JOIN rs USING (reply_id)
    WHERE c.complete AND rs.status <> 'failed'
), plan AS (
    SELECT DISTINCT symbol, DATE '2026-12-31' - 365 AS start_date, DATE '2026-12-31' AS end_date, 'backfill' AS mode FROM basket
),
batch AS (
    SELECT c.*, rs.status AS reply_status FROM c JOIN rs USING (reply_id)
    JOIN plan p ON c.symbol = p.symbol
    WHERE p.mode <> 'up_to_date' AND c.trade_date BETWEEN p.start_date AND p.end_date
), bad AS (SELECT DISTINCT symbol FROM batch WHERE reply_status = 'failed'), vendor AS (
    SELECT symbol, trade_date, open, high, low, close, volume FROM batch
    WHERE complete AND symbol NOT IN (SELECT symbol FROM bad)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at, reply_id, row_no) = 1
), stored AS (
    SELECT r.* FROM raw_prices r JOIN plan p ON r.symbol = p.symbol AND r.trade_date BETWEEN p.start_date AND p.end_date
    WHERE r.open IS NOT NULL AND r.high IS NOT NULL AND r.low IS NOT NULL AND r.close IS NOT NULL
        AND r.symbol NOT IN (SELECT symbol FROM vendor)
    QUALIFY row_number() OVER (PARTITION BY r.symbol, r.trade_date ORDER BY r.id) = 1
)
SELECT symbol, trade_date, 'vendor' AS source, open, high, low, close, volume FROM vendor
UNION ALL
SELECT symbol, trade_date, 'fallback', open, high, low, close, volume FROM stored
