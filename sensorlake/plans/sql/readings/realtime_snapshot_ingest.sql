WITH chosen AS (
  SELECT path FROM snapshot_files WHERE parsed AND n_pm BETWEEN 1 AND 50000
  ORDER BY modificationTime DESC, path DESC LIMIT 1)
SELECT pm_pos, fecha_hora, idelem, descripcion, accesoAsociado, intensidad, ocupacion, carga, nivelServicio,
       intensidadSat, velocidad, error, subarea, st_x, st_y
FROM snapshot_readings WHERE snapshot_path = (SELECT path FROM chosen)
