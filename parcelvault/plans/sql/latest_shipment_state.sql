WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_key ORDER BY status_ts DESC, extract_ts DESC) AS rn
  FROM shipment_feed
), stats AS (
  SELECT shipment_key, count(DISTINCT status_ts) AS versions, min(extract_ts) AS first_extract_ts
  FROM shipment_feed GROUP BY shipment_key
)
SELECT r.shipment_key, r.tracking_number, r.status_key, r.status_ts, r.extract_ts, r.weight_kg,
       r.transit_days_actual, s.versions, s.first_extract_ts
FROM ranked r JOIN stats s USING (shipment_key) WHERE r.rn = 1
