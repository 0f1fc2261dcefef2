WITH r AS (
  SELECT md5(replace(replace(upper(trim(customer_id)), '\', '\\'), '|', '\|')) AS hk,
    extract_ts AS load_dts, record_source, first_name, last_name, customer_type, email, phone,
    md5(concat_ws('|',
      coalesce(replace(replace(first_name, '\', '\\'), '|', '\|'), '\N'),
      coalesce(replace(replace(last_name, '\', '\\'), '|', '\|'), '\N'),
      coalesce(replace(replace(customer_type, '\', '\\'), '|', '\|'), '\N'),
      coalesce(replace(replace(email, '\', '\\'), '|', '\|'), '\N'),
      coalesce(replace(replace(phone, '\', '\\'), '|', '\|'), '\N'))) AS hash_diff
  FROM customer_feed WHERE trim(customer_id) <> ''
), one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hk, load_dts ORDER BY hash_diff DESC, record_source ASC) AS rn FROM r
  ) WHERE rn = 1
), ch AS (
  SELECT *, lag(hash_diff) OVER (PARTITION BY hk ORDER BY load_dts) AS prev FROM one
)
SELECT hk AS hub_customer_hk, load_dts, record_source, hash_diff, first_name, last_name, customer_type, email, phone
FROM ch WHERE prev IS NULL OR prev <> hash_diff
