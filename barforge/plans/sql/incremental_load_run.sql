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
), hwm AS (SELECT symbol, max(trade_date) AS hwm FROM raw_prices GROUP BY symbol),
plan AS (
    SELECT b.symbol,
        coalesce(h.hwm + 1, DATE '2026-12-31' - 365) AS start_date,
        DATE '2026-12-31' AS end_date,
        CASE WHEN coalesce(h.hwm + 1, DATE '2026-12-31' - 365) > DATE '2026-12-31' THEN 'up_to_date'
             WHEN h.hwm IS NULL THEN 'backfill' ELSE 'incremental' END AS mode
    FROM (SELECT DISTINCT symbol FROM basket) b LEFT JOIN hwm h USING (symbol)
),
batch AS (
    SELECT c.*, rs.status AS reply_status FROM c JOIN rs USING (reply_id)
    JOIN plan p ON c.symbol = p.symbol
    WHERE p.mode <> 'up_to_date' AND c.trade_date BETWEEN p.start_date AND p.end_date
), bad AS (SELECT DISTINCT symbol FROM batch WHERE reply_status = 'failed'),
fetched AS (
    SELECT symbol, trade_date, open, high, low, close, volume FROM batch
    WHERE complete AND symbol NOT IN (SELECT symbol FROM bad)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at, reply_id, row_no) = 1
), stat AS (
    SELECT p.symbol,
        CASE WHEN p.symbol IN (SELECT symbol FROM bad) THEN 'failed'
             WHEN p.symbol IN (SELECT symbol FROM fetched) THEN 'loaded' ELSE 'empty' END AS status
    FROM plan p WHERE p.mode <> 'up_to_date'
), added AS (
    SELECT * FROM fetched f
    WHERE NOT EXISTS (SELECT 1 FROM raw_prices r WHERE r.symbol = f.symbol AND r.trade_date = f.trade_date)
), win AS (
    SELECT symbol, arg_max(company_name, position) AS company_name, arg_max(sector, position) AS sector,
        arg_max(exchange, position) AS exchange
    FROM basket GROUP BY symbol
), dim2 AS (
    SELECT symbol FROM dim_stock WHERE symbol NOT IN (SELECT symbol FROM basket)
    UNION ALL SELECT symbol FROM win
), fact2 AS (
    SELECT symbol, trade_date, open, high, low, close FROM (
        SELECT symbol, trade_date, open, high, low, close FROM raw_prices
        UNION ALL SELECT symbol, trade_date, open, high, low, close FROM added
    ) WHERE symbol IN (SELECT symbol FROM dim2)
), checks AS (
    SELECT
        (SELECT count(*) FROM fact2) > 0
        AND (SELECT count(*) FROM dim2 WHERE symbol NOT IN (SELECT symbol FROM fact2)) = 0
        AND coalesce((SELECT DATE '2026-12-31' - max(trade_date) FROM fact2) <= 7, false)
        AND (SELECT count(*) FROM fact2 WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) = 0
        AND (SELECT count(*) FROM fact2 WHERE high < low) = 0
        AND (SELECT count(*) FROM (SELECT 1 FROM fact2 GROUP BY symbol, trade_date HAVING count(*) > 1)) = 0
        AS quality_ok
), counts AS (
    SELECT
        (SELECT count(*) FROM added) AS new_rows,
        (SELECT count(*) FROM plan) AS planned,
        (SELECT count(*) FROM plan WHERE mode = 'up_to_date') AS up_to_date,
        (SELECT count(*) FROM stat WHERE status = 'loaded') AS loaded,
        (SELECT count(*) FROM stat WHERE status = 'empty') AS empty,
        (SELECT count(*) FROM stat WHERE status = 'failed') AS failed
)
SELECT new_rows, planned, up_to_date, loaded, empty, failed, quality_ok,
    (CASE WHEN failed > 0 OR NOT quality_ok THEN 1 ELSE 0 END)::INTEGER AS exit_code
FROM counts, checks
