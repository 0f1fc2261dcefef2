SELECT customer_key, extract_ts, first_name, last_name, customer_type, email, phone,
  md5(concat_ws('|',
    coalesce(replace(replace(first_name, '\', '\\'), '|', '\|'), '\N'),
    coalesce(replace(replace(last_name, '\', '\\'), '|', '\|'), '\N'),
    coalesce(replace(replace(customer_type, '\', '\\'), '|', '\|'), '\N'),
    coalesce(replace(replace(email, '\', '\\'), '|', '\|'), '\N'),
    coalesce(replace(replace(phone, '\', '\\'), '|', '\|'), '\N'))) AS hash_diff
FROM (SELECT DISTINCT customer_key, extract_ts, first_name, last_name, customer_type, email, phone FROM customer_feed)
