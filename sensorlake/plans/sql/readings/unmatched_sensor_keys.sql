SELECT 'snapshot' AS source, idelem AS sensor_id, count(*) AS n_rows FROM snapshot_readings
WHERE idelem IS NOT NULL AND idelem NOT IN (SELECT id FROM measuring_points) GROUP BY idelem
UNION ALL
SELECT 'history', id, count(*) FROM traffic_history
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM measuring_points) GROUP BY id
