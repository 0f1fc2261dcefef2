WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_key ORDER BY status_ts DESC, extract_ts DESC) AS rn
                 FROM shipment_feed) WHERE rn = 1
), reg AS (
  SELECT address_key, region FROM (
    SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY extract_ts DESC, region DESC NULLS LAST) AS rn
    FROM address_feed) WHERE rn = 1
)
SELECT o.region AS origin_region, d.region AS dest_region, count(*) AS shipments, avg(cur.distance_km) AS avg_distance_km
FROM cur LEFT JOIN reg o ON cur.origin_address_key = o.address_key
         LEFT JOIN reg d ON cur.dest_address_key = d.address_key
GROUP BY 1, 2
