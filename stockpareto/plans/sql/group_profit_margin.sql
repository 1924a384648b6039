-- uses group_views. Profit margin of uncanceled sales per group and year, in percent.
SELECT s.enterprise, s.catalog, s.family_id, s.subfamily_id, CAST(s.year AS INTEGER) AS year,
       CASE WHEN s.total_amount = 0 THEN 0.0
            ELSE round(100.0 * CAST(s.profit AS DOUBLE) / CAST(s.total_amount AS DOUBLE), 5) END AS margin
FROM gsales s JOIN gy_company USING (enterprise, catalog, family_id, subfamily_id, year)
