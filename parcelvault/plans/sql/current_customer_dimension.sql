WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_key
    ORDER BY extract_ts DESC, customer_id DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, company_name DESC NULLS LAST, customer_type DESC NULLS LAST,
             email DESC NULLS LAST, phone DESC NULLS LAST, registration_date DESC NULLS LAST,
             loyalty_tier DESC NULLS LAST, record_source DESC NULLS LAST) AS rn
  FROM customer_feed
)
SELECT customer_key, upper(trim(customer_id)) AS customer_id, first_name, last_name, company_name,
       customer_type, email, phone, registration_date, loyalty_tier
FROM ranked WHERE rn = 1
