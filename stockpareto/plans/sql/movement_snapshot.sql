-- Warehouse header table after a full load.
, q AS (
  SELECT enterprise, movimiento_id, CAST(sum(cantidad) AS DECIMAL(38,5)) AS quantity,
         CAST(sum(coalesce(round(CAST(cantidad AS DECIMAL(18,5)) * CAST(factor_um AS DECIMAL(18,5)), 5), 0)) AS DECIMAL(38,5)) AS total_quantity
  FROM cur_det WHERE movimiento_id IS NOT NULL GROUP BY ALL
)
SELECT h.enterprise, h.poliza_ptr_id AS id_admin, h.movement_date, h.tipo_movimiento AS movement_type,
       h.es_orden AS is_order, h.es_entrada AS is_input, h.es_salida AS is_output, h.pendiente AS pending,
       h.nota_pagada AS paid, h.cancelado AS canceled, h.folio, h.serie, h.folio_adicional AS aditional_folio,
       c.nombre AS currency, h.orden_id AS order_id_admin, q.quantity,
       coalesce(q.total_quantity, CAST(0 AS DECIMAL(38,5))) AS total_quantity,
       h.importe AS amount, h.iva, h.descuento AS discount, h.importe_descuento AS amount_discount,
       h.total, h.costo_venta AS cost_of_sale, h.importe - h.costo_venta AS profit
FROM hdr h
LEFT JOIN (SELECT DISTINCT enterprise, id, nombre FROM moneda) c ON c.enterprise = h.enterprise AND c.id = h.moneda_id
LEFT JOIN q ON q.enterprise = h.enterprise AND q.movimiento_id = h.poliza_ptr_id
