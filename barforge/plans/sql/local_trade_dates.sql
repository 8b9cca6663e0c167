SELECT vendor_date,
    try_strptime(regexp_extract(vendor_date, '^(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS trade_date
FROM (SELECT DISTINCT vendor_date FROM vendor_bars)
