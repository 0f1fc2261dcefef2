WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
), f AS (
  SELECT *,
    CASE WHEN status_key IN (6, 7, 8, 10) AND ship_date_key BETWEEN 10000101 AND 99991231 THEN
      CAST(strftime(CAST(try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') AS DATE)
                    + transit_days_actual * INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) END AS delivery_date_key
  FROM shipment_feed
), v AS (
  SELECT
    count_if(ship_date_key IS NOT NULL AND ship_date_key NOT IN (SELECT date_key FROM cal)) AS ship_date,
    count_if(delivery_date_key IS NOT NULL AND delivery_date_key NOT IN (SELECT date_key FROM cal)) AS delivery_date,
    count_if(origin_address_key IS NOT NULL AND origin_address_key NOT IN (SELECT address_key FROM address_feed)) AS origin_address,
    count_if(dest_address_key IS NOT NULL AND dest_address_key NOT IN (SELECT address_key FROM address_feed)) AS dest_address,
    count_if(sender_customer_key IS NOT NULL AND sender_customer_key NOT IN (SELECT customer_key FROM customer_feed)) AS sender_customer,
    count_if(receiver_customer_key IS NOT NULL AND receiver_customer_key NOT IN (SELECT customer_key FROM customer_feed)) AS receiver_customer,
    count_if(carrier_key IS NOT NULL AND carrier_key NOT IN (SELECT carrier_key FROM carrier_master)) AS carrier,
    count_if(service_type_key IS NOT NULL AND service_type_key NOT IN (SELECT service_type_key FROM service_catalog)) AS service_type,
    count_if(package_type_key IS NOT NULL AND package_type_key NOT IN (SELECT package_type_key FROM package_catalog)) AS package_type,
    count_if(status_key IS NOT NULL AND status_key NOT IN (SELECT status_key FROM status_codes)) AS status
  FROM f
)
SELECT reference_name, CAST(violations AS BIGINT) AS violations FROM v
UNPIVOT (violations FOR reference_name IN (ship_date, delivery_date, origin_address, dest_address,
  sender_customer, receiver_customer, carrier, service_type, package_type, status))
