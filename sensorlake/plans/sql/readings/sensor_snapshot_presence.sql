WITH t AS (SELECT count(DISTINCT snapshot_path) AS n FROM snapshot_readings)
SELECT idelem, count(DISTINCT snapshot_path) AS n_snapshots_seen, any_value(t.n) AS n_snapshots_total,
       count(DISTINCT snapshot_path) / any_value(t.n) AS presence_ratio, min(fecha_hora) AS first_seen,
       max(fecha_hora) AS last_seen
FROM snapshot_readings, t WHERE idelem IS NOT NULL GROUP BY idelem
