WITH c AS (
  SELECT carrier_key, code FROM (
    SELECT carrier_key, upper(trim(carrier_code)) AS code,
           row_number() OVER (PARTITION BY carrier_key ORDER BY extract_ts DESC, upper(trim(carrier_code)) DESC) AS rn
    FROM carrier_master) WHERE rn = 1 AND code <> ''
), s AS (
  SELECT service_type_key, code FROM (
    SELECT service_type_key, upper(trim(service_code)) AS code,
           row_number() OVER (PARTITION BY service_type_key ORDER BY extract_ts DESC, upper(trim(service_code)) DESC) AS rn
    FROM service_catalog) WHERE rn = 1 AND code <> ''
), e AS (
  SELECT replace(replace(c.code, '\', '\\'), '|', '\|') AS ce, replace(replace(s.code, '\', '\\'), '|', '\|') AS se,
         f.extract_ts, f.record_source
  FROM shipment_feed f JOIN c ON f.carrier_key = c.carrier_key JOIN s ON f.service_type_key = s.service_type_key
)
SELECT md5(ce || '|' || se) AS lnk_carrier_service_hk, md5(ce) AS hub_carrier_hk, md5(se) AS hub_service_type_hk,
       min(extract_ts) AS load_dts, arg_min(record_source, (extract_ts, record_source)) AS record_source
FROM e GROUP BY ce, se
