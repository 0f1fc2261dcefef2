SELECT status_code, status_name, status_category, is_terminal, display_order, extract_ts AS load_dts, record_source
FROM (
  SELECT upper(trim(status_code)) AS status_code, status_name, status_category, is_terminal, display_order,
         extract_ts, record_source,
         row_number() OVER (PARTITION BY upper(trim(status_code)) ORDER BY extract_ts DESC, status_key DESC) AS rn
  FROM status_codes WHERE trim(status_code) <> ''
) WHERE rn = 1
