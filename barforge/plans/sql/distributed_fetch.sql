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
), fd AS (
    SELECT request_id, min(attempt) FILTER (WHERE outcome = 'data') AS data_at
    FROM feed_attempts WHERE attempt <= 3 GROUP BY request_id
), made AS (
    SELECT a.* , fd.data_at FROM feed_attempts a JOIN fd USING (request_id)
    WHERE a.attempt <= 3 AND (fd.data_at IS NULL OR a.attempt <= fd.data_at)
), pr AS (
    SELECT request_id, any_value(run_date) AS run_date, any_value(symbol) AS symbol,
        count(*)::INTEGER AS attempts,
        max(CASE WHEN attempt = data_at THEN reply_id END) AS reply_id,
        arg_max_null(message, attempt) FILTER (WHERE outcome <> 'data') AS error
    FROM made GROUP BY request_id
), outcomes AS (
    SELECT pr.request_id, pr.run_date, pr.symbol, pr.attempts,
        CASE WHEN rs.status = 'failed' THEN 'failed' WHEN rs.status = 'loaded' THEN 'loaded' ELSE 'empty' END AS status,
        pr.reply_id,
        (CASE WHEN rs.status = 'loaded' THEN rs.complete_rows ELSE 0 END)::BIGINT AS bars,
        (pr.attempts * (pr.attempts - 1) // 2 * 3)::INTEGER AS waits_s,
        pr.error
    FROM pr LEFT JOIN rs USING (reply_id)
)
SELECT * FROM outcomes
