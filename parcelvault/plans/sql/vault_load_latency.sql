WITH r AS (
  SELECT 'shipment_feed' AS t, extract_ts FROM shipment_feed
  UNION ALL SELECT 'customer_feed', extract_ts FROM customer_feed
  UNION ALL SELECT 'address_feed', extract_ts FROM address_feed
  UNION ALL SELECT 'carrier_master', extract_ts FROM carrier_master
  UNION ALL SELECT 'service_catalog', extract_ts FROM service_catalog
  UNION ALL SELECT 'package_catalog', extract_ts FROM package_catalog
  UNION ALL SELECT 'status_codes', extract_ts FROM status_codes
), seen AS (
  SELECT source_table, extract_ts, min(committed_ts) AS visible_ts FROM load_log GROUP BY 1, 2
), d AS (
  SELECT r.extract_ts, date_diff('microsecond', r.extract_ts, visible_ts) AS delay
  FROM r LEFT JOIN seen ON r.t = seen.source_table AND r.extract_ts = seen.extract_ts
)
SELECT extract_ts, count(*) AS row_count, count(*) - count(delay) AS pending_rows,
       sum(delay) / 1e6 / count(delay) / 3600 AS mean_delay_hours, max(delay) / 1e6 / 3600 AS max_delay_hours
FROM d GROUP BY 1
