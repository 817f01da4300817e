WITH r AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.idelem, s.fecha_hora
           ORDER BY f.modificationTime DESC, s.snapshot_path DESC, s.pm_pos ASC) AS k
  FROM snapshot_readings s JOIN snapshot_files f ON f.path = s.snapshot_path
  WHERE s.idelem IS NOT NULL AND s.fecha_hora IS NOT NULL)
SELECT idelem, fecha_hora, snapshot_path, pm_pos, intensidad, ocupacion, carga, nivelServicio, velocidad, subarea, error
FROM r WHERE k = 1
