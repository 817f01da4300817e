WITH r AS (SELECT * FROM snapshot_readings WHERE fecha_hora IS NOT NULL AND idelem IS NOT NULL),
starts AS (
  SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, fecha_hora) - INTERVAL (5 * k) MINUTE AS window_start
  FROM r, range(12) t(k)),
w AS (
  SELECT s.window_start, s.window_start + INTERVAL 60 MINUTE AS window_end, r.idelem, avg(r.intensidad) AS imedia
  FROM starts s JOIN r ON r.fecha_hora >= s.window_start AND r.fecha_hora < s.window_start + INTERVAL 60 MINUTE
  GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY imedia DESC NULLS LAST, idelem) AS INTEGER)
             AS rank FROM w)
SELECT window_start, window_end, rank, idelem, imedia FROM k WHERE rank <= 15
