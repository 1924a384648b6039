-- uses group_views. Month-end stock per group from the start of history.
SELECT l.enterprise, l.catalog, l.family_id, l.subfamily_id, CAST(l.year AS INTEGER) AS year,
       CAST(l.month AS INTEGER) AS month, l.closing_units, l.closing_value
FROM gledger l JOIN gy_company USING (enterprise, catalog, family_id, subfamily_id, year)
