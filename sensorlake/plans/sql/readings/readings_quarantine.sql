WITH f AS (
  SELECT *, list_filter([CASE WHEN fecha_hora IS NULL THEN 'fecha_hora_null' END,
                         CASE WHEN ocupacion IS NOT NULL AND (ocupacion < 0 OR ocupacion > 100) THEN 'ocupacion_range' END,
                         CASE WHEN nivelServicio IS NOT NULL AND (nivelServicio < 0 OR nivelServicio > 3)
                              THEN 'nivelServicio_range' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM snapshot_readings)
SELECT * FROM f WHERE len(failed_rules) > 0
