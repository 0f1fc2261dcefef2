WITH p AS (
  SELECT upper(trim(street_line1)) AS s, upper(trim(postal_code)) AS p, upper(trim(country)) AS c,
         extract_ts, record_source
  FROM address_feed
), k AS (
  SELECT replace(replace(s, '\', '\\'), '|', '\|') || '|' || replace(replace(p, '\', '\\'), '|', '\|')
         || '|' || replace(replace(c, '\', '\\'), '|', '\|') AS bk, extract_ts, record_source
  FROM p WHERE s <> '' AND p <> '' AND c <> ''
)
SELECT md5(bk) AS hub_address_hk, bk AS address_bk, min(extract_ts) AS load_dts,
       arg_min(record_source, (extract_ts, record_source)) AS record_source
FROM k GROUP BY bk
