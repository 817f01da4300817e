-- Format, local file name and Parquet name of every probed resource URL.
WITH u AS (SELECT DISTINCT url FROM resource_probes),
f AS (
  SELECT url,
         CASE WHEN lower(url) LIKE '%.csv' OR contains(lower(url), '.csv?') THEN 'CSV'
              WHEN lower(url) LIKE '%.zip' OR contains(lower(url), '.zip?') THEN 'ZIP'
              ELSE 'UNKNOWN' END AS format,
         regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '([^/]*)$', 1) AS seg
  FROM u),
n AS (
  SELECT url, format,
         substr(regexp_replace(regexp_replace(CASE WHEN regexp_replace(seg, '\s', '', 'g') = '' THEN 'recurso' ELSE seg END,
                                              '^\s+|\s+$', '', 'g'), '[^\pL\pN_.-]+', '_', 'g'), 1, 200) AS safe
  FROM f),
named AS (
  SELECT url, format,
         CASE WHEN format = 'CSV' AND NOT lower(safe) LIKE '%.csv' THEN safe || '.csv' ELSE safe END AS file_name
  FROM n)
SELECT url, format, file_name,
       substr(regexp_replace(regexp_replace(replace(replace(file_name, '.csv', ''), '.CSV', ''), '^\s+|\s+$', '', 'g'),
                             '[^\pL\pN_.-]+', '_', 'g'), 1, 200) || '.parquet' AS parquet_name
FROM named
