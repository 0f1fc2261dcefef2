SELECT DISTINCT shipment_key, status_ts, extract_ts,
  coalesce(status_key = 8, false) AS is_return,
  coalesce(status_key = 10, false) AS is_damaged,
  coalesce(status_key = 9, false) AS is_lost
FROM shipment_feed
