SELECT r.*, p.descripcion AS desc_punto, p.cod_cent, p.distrito, p.barrio
FROM snapshot_readings r LEFT JOIN measuring_points p ON r.idelem = p.id
