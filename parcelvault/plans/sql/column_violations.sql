WITH v AS (
  SELECT
    count_if(customer_key IS NULL) AS n_customer_key, 0 AS l_customer_key,
    count_if(customer_id IS NULL) AS n_customer_id, count_if(length(customer_id) > 20) AS l_customer_id,
    count_if(first_name IS NULL) AS n_first_name, count_if(length(first_name) > 50) AS l_first_name,
    count_if(last_name IS NULL) AS n_last_name, count_if(length(last_name) > 50) AS l_last_name,
    0 AS n_company_name, count_if(length(company_name) > 100) AS l_company_name,
    count_if(customer_type IS NULL) AS n_customer_type, count_if(length(customer_type) > 20) AS l_customer_type,
    0 AS n_email, count_if(length(email) > 100) AS l_email,
    0 AS n_phone, count_if(length(phone) > 20) AS l_phone,
    count_if(registration_date IS NULL) AS n_registration_date, 0 AS l_registration_date,
    count_if(loyalty_tier IS NULL) AS n_loyalty_tier, count_if(length(loyalty_tier) > 20) AS l_loyalty_tier,
    0 AS n_extract_ts, 0 AS l_extract_ts, 0 AS n_record_source, 0 AS l_record_source
  FROM customer_feed
)
SELECT 'customer_key' AS column_name, CAST(n_customer_key AS BIGINT) AS null_violations,
       CAST(l_customer_key AS BIGINT) AS length_violations FROM v
UNION ALL SELECT 'customer_id', n_customer_id, l_customer_id FROM v
UNION ALL SELECT 'first_name', n_first_name, l_first_name FROM v
UNION ALL SELECT 'last_name', n_last_name, l_last_name FROM v
UNION ALL SELECT 'company_name', n_company_name, l_company_name FROM v
UNION ALL SELECT 'customer_type', n_customer_type, l_customer_type FROM v
UNION ALL SELECT 'email', n_email, l_email FROM v
UNION ALL SELECT 'phone', n_phone, l_phone FROM v
UNION ALL SELECT 'registration_date', n_registration_date, l_registration_date FROM v
UNION ALL SELECT 'loyalty_tier', n_loyalty_tier, l_loyalty_tier FROM v
UNION ALL SELECT 'extract_ts', n_extract_ts, l_extract_ts FROM v
UNION ALL SELECT 'record_source', n_record_source, l_record_source FROM v
