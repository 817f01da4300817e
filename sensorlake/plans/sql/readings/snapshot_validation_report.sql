WITH per AS (
  SELECT f.path AS snapshot_path, count(r.pm_pos) AS n_rows,
         count(*) FILTER (WHERE r.pm_pos IS NOT NULL AND r.fecha_hora IS NULL) AS f_null,
         count(*) FILTER (WHERE r.ocupacion IS NOT NULL AND (r.ocupacion < 0 OR r.ocupacion > 100)) AS f_oc,
         count(*) FILTER (WHERE r.nivelServicio IS NOT NULL AND (r.nivelServicio < 0 OR r.nivelServicio > 3)) AS f_ns
  FROM snapshot_files f LEFT JOIN snapshot_readings r ON r.snapshot_path = f.path GROUP BY f.path)
SELECT snapshot_path, 'expect_column_values_to_not_be_null' AS rule, 'fecha_hora' AS "column", n_rows,
       f_null AS n_failed, f_null = 0 AS success FROM per
UNION ALL SELECT snapshot_path, 'expect_column_values_to_be_between', 'ocupacion', n_rows, f_oc, f_oc = 0 FROM per
UNION ALL SELECT snapshot_path, 'expect_column_values_to_be_between', 'nivelServicio', n_rows, f_ns, f_ns = 0 FROM per
UNION ALL SELECT snapshot_path, 'expect_table_row_count_to_be_between', '', n_rows,
                 CASE WHEN n_rows BETWEEN 1 AND 50000 THEN 0 ELSE 1 END, n_rows BETWEEN 1 AND 50000 FROM per
