-- Point ids listed more than once and their number of distinct versions.
SELECT id, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS n FROM measuring_points GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
