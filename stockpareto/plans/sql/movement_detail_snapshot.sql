-- Warehouse line table after a full load, keys resolved and unit names attached.
SELECT d.enterprise, d.id AS id_admin,
       CASE WHEN h.poliza_ptr_id IS NOT NULL THEN d.movimiento_id END AS movement_id,
       CASE WHEN p.id_admin IS NOT NULL THEN d.producto_id END AS product_id,
       d.fecha AS movement_detail_date, u.nombre AS um, d.cantidad AS quantity, d.factor_um AS um_factor,
       d.precio_unitario AS unitary_price,
       CAST(coalesce(round(CAST(d.cantidad AS DECIMAL(18,5)) * CAST(d.factor_um AS DECIMAL(18,5)), 5), 0) AS DECIMAL(38,5)) AS total_quantity,
       d.importe AS amount, d.iva, d.descuento AS discount, d.existencia AS existence,
       d.costo_venta AS cost_of_sale, d.cancelado AS canceled
FROM cur_det d
LEFT JOIN hdr h ON h.enterprise = d.enterprise AND h.poliza_ptr_id = d.movimiento_id
LEFT JOIN product p ON p.enterprise = d.enterprise AND p.id_admin = d.producto_id
LEFT JOIN (SELECT DISTINCT enterprise, id, nombre FROM um) u ON u.enterprise = d.enterprise AND u.id = d.um_id
