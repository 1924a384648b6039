-- uses group_views. Uncanceled sales per group from 2024-01-01 through 2024-06-30.
, r AS (
  SELECT m.enterprise, m.catalog, m.family_id, m.subfamily_id,
         sum(l.amount) AS a, sum(l.line_profit) AS p, sum(l.quantity) AS u
  FROM lines l JOIN members m ON m.enterprise = l.enterprise AND m.product_id = l.product_id
  WHERE l.is_sale AND l.movement_detail_date >= TIMESTAMP '2024-01-01'
    AND l.movement_detail_date < TIMESTAMP '2024-07-01'
  GROUP BY ALL
)
SELECT g.enterprise, g.catalog, g.family_id, g.subfamily_id,
       CAST(coalesce(r.a, 0) AS DECIMAL(38,5)) AS total_amount,
       CAST(coalesce(r.p, 0) AS DECIMAL(38,5)) AS profit,
       CAST(coalesce(r.u, 0) AS DECIMAL(38,5)) AS units_sold
FROM grp g LEFT JOIN r USING (enterprise, catalog, family_id, subfamily_id)
