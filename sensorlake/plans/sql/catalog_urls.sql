-- Distinct web addresses in catalogue text with their first sighting and resource format.
WITH m AS (
  SELECT line_no,
         unnest(regexp_extract_all(text, '(?i)https?://[^\s"''<>]+')) AS raw,
         unnest(generate_series(1, len(regexp_extract_all(text, '(?i)https?://[^\s"''<>]+')))) AS pos
  FROM catalog_lines),
c AS (SELECT line_no, CAST(pos AS INTEGER) AS pos, regexp_replace(raw, '^[",;]+|[",;]+$', '', 'g') AS url FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no, pos) AS k FROM c)
SELECT url,
       CASE WHEN lower(url) LIKE '%.csv' OR contains(lower(url), '.csv?') THEN 'CSV'
            WHEN lower(url) LIKE '%.zip' OR contains(lower(url), '.zip?') THEN 'ZIP'
            ELSE 'UNKNOWN' END AS format,
       'catalog' AS source, line_no, pos
FROM r WHERE k = 1
