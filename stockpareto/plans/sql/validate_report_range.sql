-- The default report start 2024-01-01 checked against the first document date.
, e AS (SELECT strftime(min(movement_date), '%Y-%m-%d') AS earliest FROM hdr)
SELECT CASE WHEN earliest IS NULL THEN true ELSE '2024-01-01' >= earliest END AS valid, earliest FROM e
