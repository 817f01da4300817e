-- Unparsed times and out-of-range occupancy per monthly file.
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
)
SELECT zip_name, 'expect_column_values_to_not_be_null' AS rule, 'ts' AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE ts IS NULL) AS n_failed, count(*) FILTER (WHERE ts IS NULL) = 0 AS success
FROM loaded GROUP BY zip_name
UNION ALL
SELECT zip_name, 'expect_column_values_to_be_between', 'ocupacion', count(*),
       count(*) FILTER (WHERE ocupacion IS NOT NULL AND (ocupacion < 0 OR ocupacion > 100)),
       count(*) FILTER (WHERE ocupacion IS NOT NULL AND (ocupacion < 0 OR ocupacion > 100)) = 0
FROM loaded GROUP BY zip_name
