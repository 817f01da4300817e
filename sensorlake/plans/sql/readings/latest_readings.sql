WITH a AS (SELECT max(fecha_hora) AS m FROM snapshot_readings)
SELECT fecha_hora, idelem, intensidad, ocupacion, nivelServicio, snapshot_path, pm_pos
FROM snapshot_readings, a WHERE fecha_hora >= a.m - INTERVAL 30 MINUTE
ORDER BY fecha_hora DESC, idelem ASC NULLS LAST, snapshot_path, pm_pos LIMIT 50
