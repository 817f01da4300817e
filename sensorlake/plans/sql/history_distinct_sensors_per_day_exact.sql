-- Exact count of distinct sensors per day (the approximate query must lie within 5-10% of it).
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
)
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT id) AS DOUBLE) AS sensors_estimate
FROM loaded WHERE ts IS NOT NULL GROUP BY 1
