WITH k AS (
  SELECT upper(trim(carrier_code)) AS bk, extract_ts, record_source FROM carrier_master
  WHERE carrier_code IS NOT NULL AND trim(carrier_code) <> ''
)
SELECT md5(replace(replace(bk, '\', '\\'), '|', '\|')) AS hub_carrier_hk, bk AS carrier_code,
       min(extract_ts) AS load_dts, arg_min(record_source, (extract_ts, record_source)) AS record_source
FROM k GROUP BY bk
