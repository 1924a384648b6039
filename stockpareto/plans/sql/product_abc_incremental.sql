-- Product rows written over results stored from the data extracted up to 2024-07-01.
,cur_producto_p AS (
  SELECT * FROM (SELECT * FROM producto WHERE extracted_at <= TIMESTAMP '2024-07-01 00:00:00') producto
  QUALIFY row_number() OVER (PARTITION BY enterprise, id ORDER BY extracted_at DESC) = 1
),
prod_first_p AS (
  SELECT * FROM cur_producto_p WHERE creado IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY enterprise, codigo ORDER BY id) = 1
),
prod_last_p AS (
  SELECT * FROM cur_producto_p WHERE creado IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY enterprise, codigo ORDER BY id DESC) = 1
),
product_p AS (
  SELECT f.enterprise, f.id AS id_admin, l.codigo AS code, l.descripcion AS description,
         f.creado AS create_date, l.linea_id AS family_id, l.sublinea_id AS subfamily_id,
         CASE WHEN EXISTS (SELECT 1 FROM productomarca b
                           WHERE b.enterprise = l.enterprise AND b.id = l.marca_id)
              THEN l.marca_id END AS brand_id
  FROM prod_first_p f JOIN prod_last_p l ON f.enterprise = l.enterprise AND f.codigo = l.codigo
  WHERE EXISTS (SELECT 1 FROM linea x WHERE x.enterprise = l.enterprise AND x.id = l.linea_id)
    AND EXISTS (SELECT 1 FROM sublinea x WHERE x.enterprise = l.enterprise AND x.id = l.sublinea_id)
),
cur_mov_p AS (
  SELECT * FROM (SELECT * FROM movimiento WHERE extracted_at <= TIMESTAMP '2024-07-01 00:00:00') movimiento
  QUALIFY row_number() OVER (PARTITION BY enterprise, poliza_ptr_id ORDER BY extracted_at DESC) = 1
),
hdr_p AS (
  SELECT m.*, p.fecha AS movement_date
  FROM cur_mov_p m
  JOIN (SELECT DISTINCT enterprise, id, fecha FROM poliza) p
    ON p.enterprise = m.enterprise AND p.id = m.poliza_ptr_id
),
cur_det_p AS (
  SELECT * FROM (SELECT * FROM movimientodetalle WHERE extracted_at <= TIMESTAMP '2024-07-01 00:00:00') movimientodetalle
  QUALIFY row_number() OVER (PARTITION BY enterprise, id ORDER BY extracted_at DESC) = 1
),
lines_p AS (
  SELECT d.enterprise, d.id AS id_admin,
         CASE WHEN h.poliza_ptr_id IS NOT NULL THEN d.movimiento_id END AS movement_id,
         CASE WHEN p.id_admin IS NOT NULL THEN d.producto_id END AS product_id,
         d.fecha AS movement_detail_date, d.cantidad AS quantity, d.importe AS amount,
         d.costo_venta AS cost_of_sale,
         d.importe - CAST(d.costo_venta AS DECIMAL(18,5)) * CAST(d.cantidad AS DECIMAL(18,5)) AS line_profit,
         CAST(d.cantidad AS DECIMAL(18,5)) * CAST(d.costo_venta AS DECIMAL(18,5)) AS stock_value,
         h.poliza_ptr_id IS NOT NULL AS has_header,
         coalesce(h.tipo_movimiento = 2 AND NOT h.cancelado, false) AS is_sale,
         coalesce(h.pendiente, false) AS is_stock,
         CASE WHEN h.es_entrada THEN 1 WHEN h.es_salida THEN -1 ELSE 0 END AS sign
  FROM cur_det_p d
  LEFT JOIN hdr_p h ON h.enterprise = d.enterprise AND h.poliza_ptr_id = d.movimiento_id
  LEFT JOIN product_p p ON p.enterprise = d.enterprise AND p.id_admin = d.producto_id
)
, yrs AS (SELECT DISTINCT enterprise, year(movement_date) AS year FROM hdr),
tot AS (
  SELECT enterprise, year(movement_detail_date) AS year,
         coalesce(sum(amount), 0) AS t_amount, coalesce(sum(line_profit), 0) AS t_profit
  FROM lines WHERE is_sale GROUP BY ALL
),
ps AS (
  SELECT enterprise, product_id, year(movement_detail_date) AS year,
         sum(amount) AS amount, sum(line_profit) AS profit
  FROM lines WHERE product_id IS NOT NULL GROUP BY ALL
),
base AS (
  SELECT p.enterprise, p.id_admin AS product_id, y.year, p.description,
         nullif(ps.amount, 0) AS amount, nullif(ps.profit, 0) AS profit,
         coalesce(t.t_amount, 0) AS t_amount, coalesce(t.t_profit, 0) AS t_profit
  FROM product p
  JOIN yrs y ON y.enterprise = p.enterprise AND y.year >= year(p.create_date)
  LEFT JOIN ps ON ps.enterprise = p.enterprise AND ps.product_id = p.id_admin AND ps.year = y.year
  LEFT JOIN tot t ON t.enterprise = p.enterprise AND t.year = y.year
),
ranked AS (
  SELECT *, amount IS NOT NULL AND amount <> 0 AS seller,
         sum(amount) OVER w AS run_a, sum(coalesce(profit, 0)) OVER w AS run_p
  FROM base
  WINDOW w AS (PARTITION BY enterprise, year, (amount IS NOT NULL AND amount <> 0)
               ORDER BY amount DESC, lower(description), product_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cls AS (
  SELECT enterprise, product_id, CAST(year AS INTEGER) AS year,
    CASE WHEN NOT seller OR t_amount <= 0 THEN 0.0
         ELSE round(100.0 * CAST(amount AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS sales_percentage,
    CASE WHEN NOT seller THEN 100.0 WHEN t_amount <= 0 THEN 0.0
         ELSE round(100.0 * CAST(run_a AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS acc_sales_percentage,
    CASE WHEN NOT seller OR t_profit <= 0 THEN 0.0
         ELSE round(100.0 * CAST(coalesce(profit, 0) AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS profit_percentage,
    CASE WHEN NOT seller THEN 100.0 WHEN t_profit <= 0 THEN 0.0
         ELSE round(100.0 * CAST(run_p AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS acc_profit_percentage,
    CASE WHEN NOT seller THEN 'C' WHEN t_amount <= 0 THEN 'A'
         WHEN run_a * 100 <= t_amount * 80 THEN 'A' WHEN run_a * 100 <= t_amount * 95 THEN 'B'
         ELSE 'C' END AS sold_abc,
    CASE WHEN NOT seller THEN 'C' WHEN t_profit <= 0 THEN 'A'
         WHEN run_p * 100 <= t_profit * 80 THEN 'A' WHEN run_p * 100 <= t_profit * 95 THEN 'B'
         ELSE 'C' END AS profit_abc
  FROM ranked
)
,
fresh AS (
SELECT enterprise, product_id, year, sales_percentage, acc_sales_percentage,
       profit_percentage, acc_profit_percentage, sold_abc, profit_abc,
       CASE WHEN sold_abc = 'A' AND profit_abc = 'A' THEN 'AA' END AS top_products
FROM cls
),
stored AS (
  SELECT DISTINCT p.enterprise, p.id_admin AS product_id, CAST(y.year AS INTEGER) AS year
  FROM product_p p
  JOIN (SELECT DISTINCT enterprise, year(movement_date) AS year FROM hdr_p) y
    ON y.enterprise = p.enterprise AND y.year >= year(p.create_date)
)
SELECT f.*, TIMESTAMP '2024-07-15 00:00:00' AS last_update
FROM fresh f LEFT JOIN stored s ON s.enterprise = f.enterprise AND s.product_id = f.product_id AND s.year = f.year
WHERE s.product_id IS NULL OR f.year = 2024
