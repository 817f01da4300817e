WITH a AS (SELECT max(fecha_hora) AS m FROM snapshot_readings)
SELECT date_trunc('minute', fecha_hora) AS minuto, avg(intensidad) AS intensidad_media
FROM snapshot_readings, a WHERE fecha_hora >= a.m - INTERVAL 120 MINUTE
GROUP BY ALL ORDER BY minuto
