-- Filled and missing quarter-hour slots per sensor and day.
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
)
SELECT id, CAST(ts AS DATE) AS day, count(*) AS n_rows,
       CAST(count(DISTINCT hour(ts) * 4 + minute(ts) // 15) AS INTEGER) AS filled_slots,
       CAST(96 - count(DISTINCT hour(ts) * 4 + minute(ts) // 15) AS INTEGER) AS missing_slots
FROM loaded WHERE ts IS NOT NULL GROUP BY id, CAST(ts AS DATE)
