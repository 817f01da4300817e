-- The points table after a load: every listed row and value unchanged.
SELECT id, cod_cent, descripcion, tipo_elem, distrito, barrio, longitud, latitud FROM measuring_points
