WITH c AS (
  SELECT idelem, fecha_hora, ocupacion FROM snapshot_readings
  WHERE idelem IS NOT NULL AND fecha_hora IS NOT NULL AND nivelServicio >= 2),
g AS (
  SELECT *, CASE WHEN lag(fecha_hora) OVER w IS NULL OR fecha_hora - lag(fecha_hora) OVER w > INTERVAL 10 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM c WINDOW w AS (PARTITION BY idelem ORDER BY fecha_hora)),
e AS (SELECT *, sum(s) OVER (PARTITION BY idelem ORDER BY fecha_hora ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT idelem, min(fecha_hora) AS start_time, max(fecha_hora) AS end_time, count(*) AS n_readings,
       max(ocupacion) AS max_ocupacion
FROM e GROUP BY idelem, ep
