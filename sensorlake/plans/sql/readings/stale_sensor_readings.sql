WITH m AS (SELECT snapshot_path, max(fecha_hora) AS snapshot_max FROM snapshot_readings GROUP BY 1)
SELECT r.snapshot_path, r.pm_pos, r.idelem, r.fecha_hora, m.snapshot_max,
       CAST(floor(epoch_us(m.snapshot_max - r.fecha_hora) / 1000000) AS BIGINT) AS lag_seconds
FROM snapshot_readings r JOIN m USING (snapshot_path)
WHERE r.fecha_hora IS NOT NULL AND r.fecha_hora < m.snapshot_max - INTERVAL 15 MINUTE
