-- Three sensors with the highest mean flow in each district.
WITH means AS (SELECT id, avg(intensidad) AS m FROM traffic_history GROUP BY id HAVING avg(intensidad) IS NOT NULL),
d AS (SELECT DISTINCT id, distrito FROM measuring_points),
j AS (SELECT d.distrito, means.id, means.m FROM means LEFT JOIN d ON means.id = d.id),
r AS (SELECT distrito, CAST(row_number() OVER (PARTITION BY distrito ORDER BY m DESC, id) AS INTEGER) AS rank, id, m FROM j)
SELECT distrito, rank, id, m AS intensidad_media FROM r WHERE rank <= 3
