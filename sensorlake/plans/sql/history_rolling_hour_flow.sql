-- Rows and mean flow over the trailing hour (ts - 60 min, ts] of each sensor interval.
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
), keys AS (SELECT DISTINCT id, ts FROM loaded WHERE ts IS NOT NULL)
SELECT k.id, k.ts, count(*) AS rows_60min, avg(l.intensidad) AS flow_mean_60min
FROM keys k JOIN loaded l ON l.id = k.id AND l.ts > k.ts - INTERVAL 60 MINUTE AND l.ts <= k.ts
GROUP BY k.id, k.ts
