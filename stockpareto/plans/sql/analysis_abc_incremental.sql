-- uses group_views. Group rows written over results stored from the data extracted up to 2024-07-01.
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
, codes_p AS (
  SELECT DISTINCT catalog, code FROM catalog_codes WHERE catalog IS NOT NULL AND code IS NOT NULL
),
canon_p AS (
  SELECT strip_accents(lower(catalog)) AS ck, min(catalog) AS canonical FROM codes_p GROUP BY 1
),
code_win_p AS (
  SELECT strip_accents(lower(c.code)) AS code_key, arg_max(n.canonical, lower(n.canonical)) AS catalog
  FROM codes_p c JOIN canon_p n ON n.ck = strip_accents(lower(c.catalog)) GROUP BY 1
),
prodcat_p AS (
  SELECT p.*, w.catalog FROM product_p p LEFT JOIN code_win_p w ON w.code_key = strip_accents(lower(p.code))
),
members_p AS (
  SELECT enterprise, id_admin AS product_id, catalog, family_id, subfamily_id, create_date
  FROM prodcat_p WHERE catalog IS NOT NULL
),
grp_p AS (
  SELECT enterprise, catalog, family_id, subfamily_id,
         min(year(create_date)) AS first_year, count(*) AS n_products
  FROM members_p GROUP BY ALL
),
lyears_p AS (SELECT DISTINCT enterprise, year(movement_detail_date) AS year FROM lines_p),
gy_company_p AS (
  SELECT g.enterprise, g.catalog, g.family_id, g.subfamily_id, y.year
  FROM grp_p g JOIN lyears_p y ON y.enterprise = g.enterprise AND y.year >= g.first_year
),
 kp AS (
  SELECT v.*, inventory_close_p AS actual_inventory,
    CASE WHEN d > 0 THEN CAST(total_amount AS DOUBLE) / d ELSE 0 END AS sam,
    CASE WHEN d > 0 THEN CAST(profit AS DOUBLE) / d ELSE 0 END AS pam,
    CASE WHEN d > 0 AND total_amount <> 0 THEN CAST(total_amount - profit AS DOUBLE) / d ELSE 0 END AS asc_,
    CASE WHEN d > 0 THEN CAST(coalesce(scu, 0) AS DOUBLE) / d ELSE 0 END AS iau,
    CASE WHEN d > 0 THEN CAST(coalesce(scv, 0) AS DOUBLE) / d ELSE 0 END AS iap
  FROM gvals v JOIN gy_company c USING (enterprise, catalog, family_id, subfamily_id, year)
),
ranked AS (
  SELECT *, total_amount > 0 AS seller,
    sum(CASE WHEN total_amount > 0 THEN total_amount END) OVER (PARTITION BY enterprise, year) AS t_amount,
    sum(CASE WHEN total_amount > 0 THEN profit END) OVER (PARTITION BY enterprise, year) AS t_profit,
    sum(total_amount) OVER w AS run_a, sum(profit) OVER w AS run_p
  FROM kp
  WINDOW w AS (PARTITION BY enterprise, year, total_amount > 0
               ORDER BY total_amount DESC, catalog, family_id, subfamily_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cls AS (
  SELECT enterprise, catalog, family_id, subfamily_id, CAST(year AS INTEGER) AS year,
    total_amount, profit, units_sold, months AS months,
    inventory_close_u, inventory_close_p, actual_inventory,
    round(sam, 5) AS sold_average_month, round(pam, 5) AS profit_average_month,
    round(asc_, 5) AS average_selling_cost, round(iau, 5) AS inventory_average_u,
    round(iap, 5) AS inventory_average_p,
    CAST(round(CASE WHEN asc_ = 0 THEN 0 ELSE CAST(actual_inventory AS DOUBLE) / asc_ * 30 END) AS INTEGER) AS inventory_days,
    round(CASE WHEN iap = 0 THEN 0 ELSE pam / iap END, 5) AS monthly_roi,
  CASE WHEN NOT seller OR t_amount <= 0 THEN 0.0 ELSE round(100.0 * CAST(total_amount AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS sales_percentage,
  CASE WHEN NOT seller THEN 100.0 WHEN t_amount <= 0 THEN 0.0 ELSE round(100.0 * CAST(run_a AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS acc_sales_percentage,
  CASE WHEN NOT seller OR t_profit <= 0 THEN 0.0 ELSE round(100.0 * CAST(coalesce(profit, 0) AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS profit_percentage,
  CASE WHEN NOT seller THEN 100.0 WHEN t_profit <= 0 THEN 0.0 ELSE round(100.0 * CAST(run_p AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS acc_profit_percentage,
  CASE WHEN NOT seller THEN 'C' WHEN t_amount <= 0 THEN 'A' WHEN run_a * 100 <= t_amount * 80 THEN 'A' WHEN run_a * 100 <= t_amount * 95 THEN 'B' ELSE 'C' END AS sold_abc,
  CASE WHEN NOT seller THEN 'C' WHEN t_profit <= 0 THEN 'A' WHEN run_p * 100 <= t_profit * 80 THEN 'A' WHEN run_p * 100 <= t_profit * 95 THEN 'B' ELSE 'C' END AS profit_abc
  FROM ranked
)
,
fresh AS (
SELECT *, CASE WHEN sold_abc = 'A' AND profit_abc = 'A' THEN 'AA' END AS top_products FROM cls
)
SELECT f.*, TIMESTAMP '2024-07-15 00:00:00' AS last_update
FROM fresh f LEFT JOIN gy_company_p s
  ON s.enterprise = f.enterprise AND s.catalog = f.catalog AND s.family_id = f.family_id
 AND s.subfamily_id = f.subfamily_id AND s.year = f.year
WHERE s.year IS NULL OR 2024 <= f.year
