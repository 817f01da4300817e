WITH a AS (SELECT max(fecha_hora) AS m FROM snapshot_readings)
SELECT r.fecha_hora, r.idelem, p.descripcion, p.distrito, p.barrio, r.intensidad, r.ocupacion, r.nivelServicio,
       r.snapshot_path, r.pm_pos
FROM snapshot_readings r CROSS JOIN a LEFT JOIN measuring_points p ON r.idelem = p.id
WHERE r.fecha_hora >= a.m - INTERVAL 90 MINUTE
ORDER BY r.fecha_hora DESC, r.idelem NULLS LAST, r.snapshot_path NULLS LAST, r.pm_pos NULLS LAST,
         p.descripcion NULLS LAST, p.distrito NULLS LAST, p.barrio NULLS LAST
LIMIT 100
