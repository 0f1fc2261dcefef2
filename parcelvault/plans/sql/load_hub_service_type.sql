WITH k AS (
  SELECT upper(trim(service_code)) AS bk, extract_ts, record_source FROM service_catalog
  WHERE service_code IS NOT NULL AND trim(service_code) <> ''
)
SELECT md5(replace(replace(bk, '\', '\\'), '|', '\|')) AS hub_service_type_hk, bk AS service_code,
       min(extract_ts) AS load_dts, arg_min(record_source, (extract_ts, record_source)) AS record_source
FROM k GROUP BY bk
