-- uses group_views. Uncanceled sales, profit and units per group and company line year.
SELECT s.enterprise, s.catalog, s.family_id, s.subfamily_id, CAST(s.year AS INTEGER) AS year,
       s.total_amount, s.profit, CAST(round(s.units_exact) AS INTEGER) AS units_sold
FROM gsales s JOIN gy_company USING (enterprise, catalog, family_id, subfamily_id, year)
