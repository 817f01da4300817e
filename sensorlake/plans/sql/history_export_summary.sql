-- Mean flow and occupancy per raw interval text and sensor.
SELECT fecha, id, avg(intensidad) AS intensidad_media, avg(ocupacion) AS ocupacion_media
FROM traffic_history GROUP BY fecha, id
