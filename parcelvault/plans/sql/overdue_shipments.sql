WITH valid AS (
  SELECT * FROM shipment_feed
  WHERE trim(tracking_number) <> '' AND ship_date_key BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND NOT coalesce(weight_kg <= 0, false) AND NOT coalesce(transit_days_actual < 0, false)
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_key ORDER BY status_ts DESC, extract_ts DESC) AS rn
                 FROM valid) WHERE rn = 1
), promised AS (
  SELECT *, CAST(strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') AS DATE)
    + CASE service_type_key WHEN 1 THEN 5 WHEN 2 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 0 WHEN 5 THEN 5
           WHEN 6 THEN 2 WHEN 7 THEN 7 WHEN 8 THEN 14 ELSE 3 END AS due_date
  FROM cur
), st AS (
  SELECT * FROM (SELECT status_key, is_terminal, row_number() OVER (PARTITION BY status_key ORDER BY extract_ts DESC, upper(trim(status_code)) DESC) AS rn
                 FROM status_codes) WHERE rn = 1 AND is_terminal
), today AS (
  SELECT CAST(max(extract_ts) AS DATE) AS day FROM shipment_feed
)
SELECT shipment_key, upper(trim(tracking_number)) AS tracking_number, carrier_key, sender_customer_key, status_key, due_date,
       CAST(day - due_date AS INTEGER) AS days_overdue
FROM promised, today
WHERE due_date < day AND NOT EXISTS (SELECT 1 FROM st WHERE st.status_key = promised.status_key)
