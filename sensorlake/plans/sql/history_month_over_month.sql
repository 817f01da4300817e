-- Mean flow per sensor and partition month beside the previous calendar month's.
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
), m AS (
  SELECT id, year, month, avg(intensidad) AS intensidad_media, year * 12 + month - 1 AS mi
  FROM loaded WHERE intensidad IS NOT NULL GROUP BY id, year, month)
SELECT a.id, a.year, a.month, a.intensidad_media, b.intensidad_media AS prev_intensidad_media,
       a.intensidad_media - b.intensidad_media AS change
FROM m a LEFT JOIN m b ON a.id = b.id AND b.mi = a.mi - 1
