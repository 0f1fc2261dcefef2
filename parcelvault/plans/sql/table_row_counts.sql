SELECT * FROM (
  SELECT 'address_feed' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM address_feed
  UNION ALL SELECT 'carrier_master', count(*) FROM carrier_master
  UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
  UNION ALL SELECT 'package_catalog', count(*) FROM package_catalog
  UNION ALL SELECT 'service_catalog', count(*) FROM service_catalog
  UNION ALL SELECT 'shipment_feed', count(*) FROM shipment_feed
  UNION ALL SELECT 'status_codes', count(*) FROM status_codes
) ORDER BY table_name
