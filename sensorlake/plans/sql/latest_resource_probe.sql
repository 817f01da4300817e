-- Latest probe of each resource URL and its number of distinct probes.
WITH d AS (SELECT DISTINCT * FROM resource_probes),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY checked_at DESC) AS k,
             count(*) OVER (PARTITION BY url) AS n_probes FROM d)
SELECT url, checked_at, http_status, content_type, content_length, n_probes FROM r WHERE k = 1
