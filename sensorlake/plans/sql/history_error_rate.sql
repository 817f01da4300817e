-- Rows, faulty rows (error code 'S' once trimmed and upper-cased) and their share per sensor and file month.
SELECT id, CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
       CAST(regexp_extract(zip_name, '([0-9]{1,2})-([0-9]{4})\.zip$', 1) AS INTEGER) AS month,
       count(*) AS n_rows, count(*) FILTER (WHERE upper(trim(error)) = 'S') AS n_faulty,
       count(*) FILTER (WHERE upper(trim(error)) = 'S') / count(*) AS faulty_share
FROM traffic_history GROUP BY ALL
