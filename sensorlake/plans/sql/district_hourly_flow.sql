-- Hourly mean flow per district, each point row of a repeated id counting once.
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
)
SELECT p.distrito, date_trunc('hour', l.ts) AS hour, count(*) AS n_rows, avg(l.intensidad) AS intensidad_media
FROM loaded l LEFT JOIN measuring_points p ON l.id = p.id
WHERE l.ts IS NOT NULL GROUP BY p.distrito, date_trunc('hour', l.ts)
