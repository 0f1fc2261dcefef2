SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
  CAST(isodow(d) AS TINYINT) AS day_of_week, strftime(d, '%a') AS day_name,
  CAST(day(d) AS TINYINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
  CAST(weekofyear(d) AS TINYINT) AS week_of_year, CAST(month(d) AS TINYINT) AS month_number,
  strftime(d, '%b') AS month_name, CAST(quarter(d) AS TINYINT) AS quarter, CAST(year(d) AS SMALLINT) AS year,
  isodow(d) >= 6 AS is_weekend, false AS is_holiday
FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
