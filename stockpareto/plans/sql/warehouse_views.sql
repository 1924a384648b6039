-- Warehouse tables rebuilt from the landing extracts: current versions,
-- products merged by code, headers with their ledger date, lines with their
-- header's flags and resolved keys.
cur_producto AS (
  SELECT * FROM producto
  QUALIFY row_number() OVER (PARTITION BY enterprise, id ORDER BY extracted_at DESC) = 1
),
prod_first AS (
  SELECT * FROM cur_producto WHERE creado IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY enterprise, codigo ORDER BY id) = 1
),
prod_last AS (
  SELECT * FROM cur_producto WHERE creado IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY enterprise, codigo ORDER BY id DESC) = 1
),
product AS (
  SELECT f.enterprise, f.id AS id_admin, l.codigo AS code, l.descripcion AS description,
         f.creado AS create_date, l.linea_id AS family_id, l.sublinea_id AS subfamily_id,
         CASE WHEN EXISTS (SELECT 1 FROM productomarca b
                           WHERE b.enterprise = l.enterprise AND b.id = l.marca_id)
              THEN l.marca_id END AS brand_id
  FROM prod_first f JOIN prod_last l ON f.enterprise = l.enterprise AND f.codigo = l.codigo
  WHERE EXISTS (SELECT 1 FROM linea x WHERE x.enterprise = l.enterprise AND x.id = l.linea_id)
    AND EXISTS (SELECT 1 FROM sublinea x WHERE x.enterprise = l.enterprise AND x.id = l.sublinea_id)
),
cur_mov AS (
  SELECT * FROM movimiento
  QUALIFY row_number() OVER (PARTITION BY enterprise, poliza_ptr_id ORDER BY extracted_at DESC) = 1
),
hdr AS (
  SELECT m.*, p.fecha AS movement_date
  FROM cur_mov m
  JOIN (SELECT DISTINCT enterprise, id, fecha FROM poliza) p
    ON p.enterprise = m.enterprise AND p.id = m.poliza_ptr_id
),
cur_det AS (
  SELECT * FROM movimientodetalle
  QUALIFY row_number() OVER (PARTITION BY enterprise, id ORDER BY extracted_at DESC) = 1
),
lines AS (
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
  FROM cur_det d
  LEFT JOIN hdr h ON h.enterprise = d.enterprise AND h.poliza_ptr_id = d.movimiento_id
  LEFT JOIN product p ON p.enterprise = d.enterprise AND p.id_admin = d.producto_id
)
