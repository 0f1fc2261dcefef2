WITH k AS (
  SELECT upper(trim(tracking_number)) AS bk, extract_ts, record_source FROM shipment_feed
  WHERE tracking_number IS NOT NULL AND trim(tracking_number) <> ''
)
SELECT md5(replace(replace(bk, '\', '\\'), '|', '\|')) AS hub_shipment_hk, bk AS tracking_number,
       min(extract_ts) AS load_dts, arg_min(record_source, (extract_ts, record_source)) AS record_source
FROM k GROUP BY bk
