WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY address_key
    ORDER BY extract_ts DESC, street_line1 DESC NULLS LAST, street_line2 DESC NULLS LAST,
             city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST,
             country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
             address_type DESC NULLS LAST, region DESC NULLS LAST, record_source DESC NULLS LAST) AS rn
  FROM address_feed
)
SELECT address_key, street_line1, street_line2, city, state_province, postal_code, country,
       latitude, longitude, address_type, region
FROM ranked WHERE rn = 1
