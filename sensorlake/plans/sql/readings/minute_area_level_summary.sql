SELECT date_trunc('minute', fecha_hora) AS minuto, subarea, nivelServicio,
       avg(intensidad) AS intensidad_media, avg(ocupacion) AS ocupacion_media
FROM snapshot_readings GROUP BY ALL
