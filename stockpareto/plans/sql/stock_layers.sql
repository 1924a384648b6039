-- Stock on hand on 2024-07-15, laid over the receipts from the latest one back.
, moved AS (
  SELECT * FROM lines WHERE is_stock AND product_id IS NOT NULL AND movement_detail_date < TIMESTAMP '2024-07-15'
), stock AS (
  SELECT enterprise, product_id, sum(sign * quantity) AS units FROM moved GROUP BY ALL
), receipts AS (
  SELECT *, sum(quantity) OVER (PARTITION BY enterprise, product_id ORDER BY movement_detail_date DESC, id_admin DESC) - quantity AS later
  FROM moved WHERE sign = 1 AND quantity > 0
)
SELECT r.enterprise, r.product_id, r.id_admin AS line_id, r.movement_detail_date AS receipt_date,
       CAST(floor(epoch(TIMESTAMP '2024-07-15' - r.movement_detail_date) / 86400) AS INT) AS age_days,
       least(r.quantity, s.units - r.later) AS units_left, r.cost_of_sale AS unit_cost,
       round(CAST(least(r.quantity, s.units - r.later) AS DECIMAL(18,5)) * CAST(r.cost_of_sale AS DECIMAL(18,5)), 5) AS value
FROM receipts r JOIN stock s USING (enterprise, product_id)
WHERE s.units > r.later
