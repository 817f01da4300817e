-- Every history row with its parsed time and file month.
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
)
SELECT id, fecha, tipo_elem, intensidad, ocupacion, carga, vmed, error, periodo_integracion, zip_name, ts, year, month
FROM loaded
