WITH k AS (
  SELECT ship_date_key, count(*) AS row_count FROM shipment_feed
  WHERE ship_date_key IS NOT NULL GROUP BY ship_date_key
), d AS (
  SELECT ship_date_key, row_count,
         CASE WHEN ship_date_key BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS ship_date
  FROM k
)
SELECT ship_date_key, ship_date,
       coalesce(ship_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31', false) AS in_calendar,
       row_count
FROM d
