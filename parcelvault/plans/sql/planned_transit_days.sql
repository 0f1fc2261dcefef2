SELECT DISTINCT shipment_key, status_ts, extract_ts,
  CAST(CASE service_type_key WHEN 1 THEN 5 WHEN 2 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 0 WHEN 5 THEN 5
       WHEN 6 THEN 2 WHEN 7 THEN 7 WHEN 8 THEN 14 ELSE 3 END AS INTEGER) AS transit_days_planned
FROM shipment_feed
