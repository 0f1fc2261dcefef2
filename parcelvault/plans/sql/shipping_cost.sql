SELECT DISTINCT shipment_key, status_ts, extract_ts,
  CAST(round(3.50
    + 1.2 * CAST(CAST(weight_kg AS VARCHAR) AS DECIMAL(24,8))
    + 0.005 * CAST(CAST(distance_km AS VARCHAR) AS DECIMAL(24,8))
    + CASE service_type_key WHEN 2 THEN 8 WHEN 3 THEN 15 WHEN 4 THEN 25 WHEN 6 THEN 5
                            WHEN 7 THEN 50 WHEN 8 THEN 12 WHEN 10 THEN 3 ELSE 0 END, 2) AS DOUBLE)
  AS shipping_cost_usd
FROM shipment_feed
