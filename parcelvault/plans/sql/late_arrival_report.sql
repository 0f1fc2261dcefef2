SELECT CAST(extract_ts AS DATE) AS extract_date, count(*) AS row_count,
  count_if(epoch_us(extract_ts) - epoch_us(status_ts) > CAST(172800000000 AS BIGINT)) AS late_rows,
  max(epoch_us(extract_ts) - epoch_us(status_ts)) / 3600000000.0 AS max_lag_hours
FROM shipment_feed GROUP BY 1
