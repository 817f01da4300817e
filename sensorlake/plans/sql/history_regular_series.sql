-- Every sensor's quarter-hours from first to last, gaps of at most two hours filled along a line.
WITH loaded AS (
  SELECT *,
    coalesce(try_strptime(fecha, '%Y-%m-%d %H:%M:%S'), try_strptime(fecha, '%d/%m/%Y %H:%M:%S'),
             try_strptime(fecha, '%Y/%m/%d %H:%M:%S'), try_strptime(fecha, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fecha, '%d/%m/%Y')) AS ts,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
    CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month
  FROM traffic_history
), measured AS (
  SELECT id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, avg(intensidad) AS flow
  FROM loaded WHERE ts IS NOT NULL AND intensidad >= 0 AND NOT isnan(intensidad) GROUP BY ALL
), slots AS (
  SELECT id, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM measured GROUP BY id
), around AS (
  SELECT s.id, s.slot, before.slot AS t0, before.flow AS f0, after.slot AS t1, after.flow AS f1
  FROM slots s
  ASOF JOIN measured before ON s.id = before.id AND s.slot >= before.slot
  ASOF JOIN measured after ON s.id = after.id AND s.slot <= after.slot
)
SELECT id, slot,
  CASE WHEN t0 = t1 THEN f0
       WHEN t1 - t0 <= INTERVAL 2 HOUR THEN f0 + (f1 - f0) * epoch(slot - t0) / epoch(t1 - t0) END AS intensidad,
  CASE WHEN t0 = t1 THEN 'measured' WHEN t1 - t0 <= INTERVAL 2 HOUR THEN 'filled' ELSE 'missing' END AS origin
FROM around
