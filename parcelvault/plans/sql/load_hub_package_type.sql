WITH k AS (
  SELECT upper(trim(package_code)) AS bk, extract_ts, record_source FROM package_catalog
  WHERE package_code IS NOT NULL AND trim(package_code) <> ''
)
SELECT md5(replace(replace(bk, '\', '\\'), '|', '\|')) AS hub_package_type_hk, bk AS package_code,
       min(extract_ts) AS load_dts, arg_min(record_source, (extract_ts, record_source)) AS record_source
FROM k GROUP BY bk
