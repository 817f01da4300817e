SELECT f.path AS snapshot_path, f.modificationTime, f.parsed,
       count(r.pm_pos) AS n_records, count(DISTINCT r.idelem) AS n_sensors,
       count(*) FILTER (WHERE r.pm_pos IS NOT NULL AND r.idelem IS NULL) AS n_null_idelem,
       count(DISTINCT r.idelem) FILTER (WHERE r.idelem IS NOT NULL
                                        AND r.idelem NOT IN (SELECT id FROM measuring_points)) AS n_unmatched,
       max(r.fecha_hora) AS max_fecha_hora
FROM snapshot_files f LEFT JOIN snapshot_readings r ON r.snapshot_path = f.path
GROUP BY f.path, f.modificationTime, f.parsed
