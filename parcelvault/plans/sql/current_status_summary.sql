WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_key ORDER BY status_ts DESC, extract_ts DESC) AS rn
                 FROM shipment_feed) WHERE rn = 1
), st AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY status_key ORDER BY extract_ts DESC, upper(trim(status_code)) DESC) AS rn
                 FROM status_codes) WHERE rn = 1
), c AS (
  SELECT st.status_category, st.is_terminal, count(*) AS shipments
  FROM cur LEFT JOIN st ON cur.status_key = st.status_key GROUP BY 1, 2
)
SELECT status_category, is_terminal, shipments, shipments / sum(shipments) OVER () AS share FROM c
