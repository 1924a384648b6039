-- Amount, profit and quantity of every product in every header year since its creation.
, yrs AS (SELECT DISTINCT enterprise, year(movement_date) AS year FROM hdr),
ps AS (
  SELECT enterprise, product_id, year(movement_detail_date) AS year,
         sum(amount) AS amount, sum(line_profit) AS profit, sum(quantity) AS quantity
  FROM lines WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT p.enterprise, p.id_admin AS product_id, CAST(y.year AS INTEGER) AS year,
       CAST(nullif(ps.amount, 0) AS DECIMAL(38,5)) AS amount,
       CAST(nullif(ps.profit, 0) AS DECIMAL(38,5)) AS profit,
       CAST(nullif(ps.quantity, 0) AS DECIMAL(38,5)) AS quantity
FROM product p
JOIN yrs y ON y.enterprise = p.enterprise AND y.year >= year(p.create_date)
LEFT JOIN ps ON ps.enterprise = p.enterprise AND ps.product_id = p.id_admin AND ps.year = y.year
