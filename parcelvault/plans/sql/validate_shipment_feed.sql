SELECT shipment_key, tracking_number, extract_ts, status_ts, reason FROM (
  SELECT *,
    CASE
      WHEN tracking_number IS NULL OR trim(tracking_number) = '' THEN 'missing_tracking_number'
      WHEN NOT (ship_date_key BETWEEN 10000101 AND 99991231)
           OR try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') IS NULL THEN 'bad_ship_date'
      WHEN weight_kg <= 0 THEN 'bad_weight'
      WHEN transit_days_actual < 0 THEN 'bad_transit_days'
    END AS reason
  FROM shipment_feed
) WHERE reason IS NOT NULL
