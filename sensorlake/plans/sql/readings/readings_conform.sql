WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts
  FROM traffic_history)
SELECT 'snapshot' AS source, CAST(fecha_hora AS TIMESTAMP) AS time, idelem, intensidad, ocupacion, nivelServicio,
       subarea, st_x AS lon, st_y AS lat
FROM snapshot_readings
UNION ALL
SELECT 'history', ts, id, intensidad, ocupacion, NULL, NULL, NULL, NULL FROM loaded
