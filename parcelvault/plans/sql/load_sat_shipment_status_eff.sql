WITH st AS (
  SELECT * FROM (SELECT status_key, upper(trim(status_code)) AS code, status_category, is_terminal,
                 row_number() OVER (PARTITION BY status_key ORDER BY extract_ts DESC, upper(trim(status_code)) DESC) AS rn
                 FROM status_codes) WHERE rn = 1 AND code <> ''
), ev AS (
  SELECT upper(trim(f.tracking_number)) AS t, st.code, st.status_category, st.is_terminal, f.status_ts, f.extract_ts, f.record_source
  FROM shipment_feed f JOIN st ON f.status_key = st.status_key WHERE trim(f.tracking_number) <> ''
), pt AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY t, status_ts ORDER BY extract_ts DESC, code DESC, record_source ASC) AS rn FROM ev)
  WHERE rn = 1
), s AS (
  SELECT *, lag(code) OVER (PARTITION BY t ORDER BY status_ts) AS prev FROM pt
), tl AS (
  SELECT md5(replace(replace(t, '\', '\\'), '|', '\|') || '|' || replace(replace(code, '\', '\\'), '|', '\|')) AS lnk_shipment_status_hk,
         t AS tracking_number, code AS status_code, status_category, is_terminal, status_ts AS effective_from,
         lead(status_ts) OVER (PARTITION BY t ORDER BY status_ts) AS effective_to
  FROM s WHERE prev IS NULL OR prev <> code
)
SELECT * FROM tl
