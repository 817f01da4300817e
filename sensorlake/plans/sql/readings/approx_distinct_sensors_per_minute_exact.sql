SELECT date_trunc('minute', fecha_hora) AS minuto, CAST(count(DISTINCT idelem) AS DOUBLE) AS sensors_estimate
FROM snapshot_readings WHERE fecha_hora IS NOT NULL AND idelem IS NOT NULL GROUP BY 1
