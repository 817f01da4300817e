-- Digests shared by two or more landed files, with their size and sorted paths.
SELECT sha256(content) AS sha256, count(*) AS n_files, max(octet_length(content)) AS bytes,
       list_sort(list(path)) AS paths
FROM landed_files GROUP BY sha256(content) HAVING count(*) >= 2
