WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_key ORDER BY status_ts DESC, extract_ts DESC) AS rn
                 FROM shipment_feed) WHERE rn = 1 AND sender_customer_key IS NOT NULL
), c AS (
  SELECT CAST(ship_date_key // 100 AS INTEGER) AS ship_month, sender_customer_key, count(*) AS shipments
  FROM cur GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ship_month ORDER BY shipments DESC, sender_customer_key) AS INTEGER) AS sender_rank FROM c
)
SELECT ship_month, sender_rank, sender_customer_key, shipments FROM r WHERE sender_rank <= 10
