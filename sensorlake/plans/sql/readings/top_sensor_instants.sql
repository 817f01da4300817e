WITH a AS (SELECT max(fecha_hora) AS m FROM snapshot_readings)
SELECT idelem, fecha_hora AS t, avg(intensidad) AS intensidad_media
FROM snapshot_readings, a WHERE fecha_hora >= a.m - INTERVAL 60 MINUTE
GROUP BY idelem, fecha_hora
ORDER BY intensidad_media DESC NULLS LAST, idelem ASC NULLS LAST, t LIMIT 10
