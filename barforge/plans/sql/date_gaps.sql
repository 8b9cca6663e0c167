SELECT symbol, gap_start, gap_end, (gap_end - gap_start)::INTEGER AS days FROM (
    SELECT symbol, trade_date AS gap_start, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap_end
    FROM (SELECT DISTINCT symbol, trade_date FROM raw_prices)
) WHERE gap_end IS NOT NULL AND gap_end - gap_start >= 5
