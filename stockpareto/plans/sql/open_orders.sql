, ordered AS (
  SELECT o.enterprise, o.poliza_ptr_id AS order_id, l.product_id, any_value(o.movement_date) AS order_date, coalesce(sum(l.quantity), 0) AS ordered_units
  FROM hdr o JOIN lines l ON l.enterprise = o.enterprise AND l.movement_id = o.poliza_ptr_id
  WHERE o.es_orden AND NOT o.cancelado AND l.product_id IS NOT NULL
  GROUP BY ALL
), delivered AS (
  SELECT d.enterprise, d.orden_id AS order_id, l.product_id, coalesce(sum(l.quantity), 0) AS units, max(d.movement_date) AS last_delivery
  FROM hdr d JOIN lines l ON l.enterprise = d.enterprise AND l.movement_id = d.poliza_ptr_id
  WHERE NOT d.es_orden AND NOT d.cancelado
  GROUP BY ALL
)
SELECT o.*, coalesce(d.units, 0) AS delivered_units, o.ordered_units - coalesce(d.units, 0) AS open_units, d.last_delivery
FROM ordered o LEFT JOIN delivered d USING (enterprise, order_id, product_id)
WHERE o.ordered_units > coalesce(d.units, 0)
