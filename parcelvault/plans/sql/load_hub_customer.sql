WITH k AS (
  SELECT upper(trim(customer_id)) AS bk, extract_ts, record_source FROM customer_feed
  WHERE customer_id IS NOT NULL AND trim(customer_id) <> ''
)
SELECT md5(replace(replace(bk, '\', '\\'), '|', '\|')) AS hub_customer_hk, bk AS customer_id,
       min(extract_ts) AS load_dts, arg_min(record_source, (extract_ts, record_source)) AS record_source
FROM k GROUP BY bk
