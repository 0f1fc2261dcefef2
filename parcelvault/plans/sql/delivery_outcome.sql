WITH e AS (
  SELECT DISTINCT shipment_key, status_ts, extract_ts, status_key, ship_date_key, transit_days_actual
  FROM shipment_feed
), d AS (
  SELECT *,
    CASE WHEN status_key IN (6, 7, 8, 10) THEN transit_days_actual END AS days,
    CASE WHEN ship_date_key BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS ship_date
  FROM e
)
SELECT shipment_key, status_ts, extract_ts, days AS transit_days_actual,
  CAST(strftime(ship_date + days * INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS delivery_date_key
FROM d
