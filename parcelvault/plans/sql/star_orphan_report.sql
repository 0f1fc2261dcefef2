WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_key ORDER BY status_ts DESC, extract_ts DESC) AS rn
                 FROM shipment_feed) WHERE rn = 1
), cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
SELECT
  CAST(sum(CASE WHEN ship_date_key IN (SELECT date_key FROM cal) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_ship_dates,
  CAST(sum(CASE WHEN origin_address_key IN (SELECT address_key FROM address_feed) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_origins,
  CAST(sum(CASE WHEN dest_address_key IN (SELECT address_key FROM address_feed) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_destinations,
  CAST(sum(CASE WHEN sender_customer_key IN (SELECT customer_key FROM customer_feed) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_senders,
  CAST(sum(CASE WHEN receiver_customer_key IN (SELECT customer_key FROM customer_feed) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_receivers,
  CAST(sum(CASE WHEN carrier_key IN (SELECT carrier_key FROM carrier_master) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_carriers,
  CAST(sum(CASE WHEN service_type_key IN (SELECT service_type_key FROM service_catalog) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_service_types,
  CAST(sum(CASE WHEN package_type_key IN (SELECT package_type_key FROM package_catalog) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_package_types,
  CAST(sum(CASE WHEN status_key IN (SELECT status_key FROM status_codes) THEN 0 ELSE 1 END) AS BIGINT) AS orphan_statuses
FROM cur
