WITH a AS (SELECT max(fecha_hora) AS m FROM snapshot_readings),
t AS (SELECT idelem, avg(intensidad) AS imedia
      FROM snapshot_readings, a WHERE fecha_hora >= a.m - INTERVAL 60 MINUTE
      GROUP BY idelem ORDER BY imedia DESC NULLS LAST, idelem ASC NULLS LAST LIMIT 15)
SELECT t.idelem, t.imedia, p.descripcion AS desc_punto, p.cod_cent, p.distrito, p.barrio
FROM t LEFT JOIN measuring_points p ON t.idelem = p.id
