-- Products whose stock on 2024-07-15 lasts less than 30 days at the pace of the last 365.
, s AS (
  SELECT p.enterprise, p.id_admin AS product_id,
         coalesce(sum(l.sign * l.quantity) FILTER (l.is_stock), 0) AS stock_units,
         coalesce(sum(l.quantity) FILTER (l.is_sale AND l.movement_detail_date >= TIMESTAMP '2024-07-15' - INTERVAL 365 DAY), 0) AS units_sold_365
  FROM product p LEFT JOIN lines l ON l.enterprise = p.enterprise AND l.product_id = p.id_admin AND l.movement_detail_date < TIMESTAMP '2024-07-15'
  GROUP BY ALL
), bought AS (
  SELECT l.enterprise, l.product_id, l.cost_of_sale AS unit_cost
  FROM lines l JOIN hdr h ON h.enterprise = l.enterprise AND h.poliza_ptr_id = l.movement_id
  WHERE h.tipo_movimiento = 1 AND NOT h.cancelado AND l.cost_of_sale IS NOT NULL AND l.movement_detail_date < TIMESTAMP '2024-07-15'
  QUALIFY row_number() OVER (PARTITION BY l.enterprise, l.product_id ORDER BY l.movement_detail_date DESC, l.id_admin DESC) = 1
), n AS (
  SELECT *, CAST((30 * units_sold_365 - 365 * greatest(stock_units, 0)) * 100000 AS HUGEINT) AS missing FROM s WHERE units_sold_365 > 0
)
SELECT n.enterprise, n.product_id, n.stock_units, n.units_sold_365,
       365 * CAST(greatest(n.stock_units, 0) AS DOUBLE) / CAST(n.units_sold_365 AS DOUBLE) AS days_left,
       (n.missing + 36499999) // 36500000 AS order_units, b.unit_cost, order_units * b.unit_cost AS order_cost
FROM n LEFT JOIN bought b USING (enterprise, product_id)
WHERE n.missing > 0
