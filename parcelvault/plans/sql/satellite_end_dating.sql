WITH r AS (
  SELECT md5(replace(replace(upper(trim(customer_id)), '\', '\\'), '|', '\|')) AS hk,
    extract_ts AS load_dts, record_source,
    md5(concat_ws('|',
      coalesce(replace(replace(first_name, '\', '\\'), '|', '\|'), '\N'),
      coalesce(replace(replace(last_name, '\', '\\'), '|', '\|'), '\N'),
      coalesce(replace(replace(customer_type, '\', '\\'), '|', '\|'), '\N'),
      coalesce(replace(replace(email, '\', '\\'), '|', '\|'), '\N'),
      coalesce(replace(replace(phone, '\', '\\'), '|', '\|'), '\N'))) AS hash_diff
  FROM customer_feed WHERE trim(customer_id) <> ''
), one AS (
  SELECT hk, load_dts, max(hash_diff) AS hash_diff FROM r GROUP BY hk, load_dts
), ch AS (
  SELECT *, lag(hash_diff) OVER (PARTITION BY hk ORDER BY load_dts) AS prev FROM one
), v AS (
  SELECT hk, load_dts FROM ch WHERE prev IS NULL OR prev <> hash_diff
)
SELECT hk AS hub_customer_hk, load_dts, lead(load_dts) OVER (PARTITION BY hk ORDER BY load_dts) AS load_end_dts FROM v
