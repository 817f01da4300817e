WITH a AS (SELECT max(fecha_hora) AS m FROM snapshot_readings)
SELECT idelem, avg(intensidad) AS imedia
FROM snapshot_readings, a WHERE fecha_hora >= a.m - INTERVAL 60 MINUTE
GROUP BY idelem ORDER BY imedia DESC NULLS LAST, idelem ASC NULLS LAST LIMIT 15
