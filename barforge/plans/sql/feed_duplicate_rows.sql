SELECT reply_id, row_no, count(*) AS copies FROM vendor_bars
GROUP BY reply_id, row_no, symbol, received_at, vendor_date, vendor_open, vendor_high, vendor_low, vendor_close, vendor_volume, vendor_adj_close HAVING count(*) > 1
