-- Years with document headers and with document lines, per company and pooled.
, hy AS (SELECT DISTINCT enterprise, year(movement_date) AS year FROM hdr),
ly AS (SELECT DISTINCT enterprise, year(fecha) AS year FROM cur_det)
SELECT enterprise AS scope, 'headers' AS basis, CAST(year AS INTEGER) AS year FROM hy
UNION ALL SELECT DISTINCT 'TODO', 'headers', CAST(year AS INTEGER) FROM hy
UNION ALL SELECT enterprise, 'lines', CAST(year AS INTEGER) FROM ly
UNION ALL SELECT DISTINCT 'TODO', 'lines', CAST(year AS INTEGER) FROM ly
