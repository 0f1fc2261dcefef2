WITH st AS (
  SELECT status_key, upper(trim(status_code)) AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY status_key ORDER BY extract_ts DESC, upper(trim(status_code)) DESC) AS rn
    FROM status_codes) WHERE rn = 1 AND trim(status_code) <> ''
), r AS (
  SELECT upper(trim(f.tracking_number)) AS t, st.code, f.extract_ts, f.record_source
  FROM shipment_feed f JOIN st ON f.status_key = st.status_key
  WHERE trim(f.tracking_number) <> ''
), e AS (
  SELECT replace(replace(t, '\', '\\'), '|', '\|') AS te, replace(replace(code, '\', '\\'), '|', '\|') AS ce,
         code, extract_ts, record_source FROM r
)
SELECT md5(te || '|' || ce) AS lnk_shipment_status_hk, md5(te) AS hub_shipment_hk, code AS status_code,
       min(extract_ts) AS load_dts, arg_min(record_source, (extract_ts, record_source)) AS record_source
FROM e GROUP BY te, ce, code
