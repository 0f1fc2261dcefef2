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
), days AS (
  SELECT CAST(d AS DATE) AS day, status_code
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) r(d), (SELECT DISTINCT status_code FROM tl)
), moved AS (
  SELECT CAST(effective_from AS DATE) AS day, status_code, 1 AS entered, 0 AS departed FROM tl
  UNION ALL SELECT CAST(effective_to AS DATE), status_code, 0, 1 FROM tl WHERE effective_to IS NOT NULL
), daily AS (
  SELECT day, status_code, sum(entered) AS entered, sum(departed) AS departed FROM moved GROUP BY ALL
)
SELECT d.day, d.status_code,
       CAST((SELECT coalesce(sum(m.entered - m.departed), 0) FROM daily m WHERE m.status_code = d.status_code AND m.day <= d.day) AS BIGINT) AS shipments,
       CAST(coalesce(n.entered, 0) AS BIGINT) AS entered, CAST(coalesce(n.departed, 0) AS BIGINT) AS departed
FROM days d LEFT JOIN daily n ON n.day = d.day AND n.status_code = d.status_code
