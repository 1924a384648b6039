, y AS (
  SELECT enterprise, product_id, year(movement_detail_date) AS year, CAST(sum(quantity) AS DOUBLE) AS q, CAST(sum(amount) AS DOUBLE) AS r,
         CAST(sum(stock_value) AS DOUBLE) AS c
  FROM lines WHERE is_sale AND product_id IS NOT NULL AND quantity IS NOT NULL AND amount IS NOT NULL AND cost_of_sale IS NOT NULL
  GROUP BY ALL
), spots AS (
  SELECT enterprise, product_id, year FROM y UNION SELECT enterprise, product_id, year + 1 FROM y
), b AS (
  SELECT s.*, coalesce(o.q, 0) AS q0, coalesce(n.q, 0) AS q1, coalesce(o.r, 0) AS r0, coalesce(n.r, 0) AS r1, coalesce(o.c, 0) AS c0, coalesce(n.c, 0) AS c1
  FROM spots s
  LEFT JOIN y n ON n.enterprise = s.enterprise AND n.product_id = s.product_id AND n.year = s.year
  LEFT JOIN y o ON o.enterprise = s.enterprise AND o.product_id = s.product_id AND o.year = s.year - 1
  WHERE EXISTS (SELECT 1 FROM y WHERE y.enterprise = s.enterprise AND y.year = s.year)
    AND EXISTS (SELECT 1 FROM y WHERE y.enterprise = s.enterprise AND y.year = s.year - 1)
)
SELECT enterprise, product_id, year, round((r1 - c1) - (r0 - c0), 5) AS profit_change,
       round(CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * (r0 - c0) / q0 ELSE (r1 - c1) - (r0 - c0) END, 5) AS volume_effect,
       round(CASE WHEN q0 > 0 AND q1 > 0 THEN r1 - q1 * r0 / q0 ELSE 0 END, 5) AS price_effect,
       round(CASE WHEN q0 > 0 AND q1 > 0 THEN q1 * c0 / q0 - c1 ELSE 0 END, 5) AS cost_effect
FROM b
