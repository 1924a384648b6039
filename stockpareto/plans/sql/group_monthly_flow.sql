-- uses group_views. Units and amount per group-month over documents applied to stock.
SELECT f.enterprise, f.catalog, f.family_id, f.subfamily_id, CAST(f.year AS INTEGER) AS year,
       CAST(f.month AS INTEGER) AS month, f.units, f.amount
FROM gflow f JOIN gy_company USING (enterprise, catalog, family_id, subfamily_id, year)
