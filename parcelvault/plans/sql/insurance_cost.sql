SELECT DISTINCT shipment_key, status_ts, extract_ts,
  CASE WHEN service_type_key IN (3, 4, 6)
       THEN CAST(round(0.02 * CAST(CAST(declared_value_usd AS VARCHAR) AS DECIMAL(24,8)), 2) AS DOUBLE)
       ELSE 0.0 END AS insurance_cost_usd
FROM shipment_feed
