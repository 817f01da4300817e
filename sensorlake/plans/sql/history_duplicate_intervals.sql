-- Sensor intervals with several rows and how many distinct measure versions they have.
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
)
SELECT id, ts, sum(n) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM (SELECT id, ts, intensidad, ocupacion, carga, vmed, error, count(*) AS n
      FROM loaded WHERE ts IS NOT NULL GROUP BY ALL)
GROUP BY id, ts HAVING sum(n) >= 2
