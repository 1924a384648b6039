-- Source rows that would break the warehouse's keys, required values and foreign keys.
SELECT DISTINCT * FROM (
  SELECT 'null_create_date' AS rule, enterprise, id FROM cur_producto WHERE creado IS NULL
  UNION ALL
  SELECT 'duplicate_code', p.enterprise, p.id FROM cur_producto p
  WHERE EXISTS (SELECT 1 FROM cur_producto q WHERE q.enterprise = p.enterprise AND q.codigo = p.codigo AND q.id < p.id)
  UNION ALL
  SELECT 'unknown_family', p.enterprise, p.id FROM cur_producto p
  WHERE p.linea_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM linea x WHERE x.enterprise = p.enterprise AND x.id = p.linea_id)
  UNION ALL
  SELECT 'unknown_subfamily', p.enterprise, p.id FROM cur_producto p
  WHERE p.sublinea_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sublinea x WHERE x.enterprise = p.enterprise AND x.id = p.sublinea_id)
  UNION ALL
  SELECT 'unknown_brand', p.enterprise, p.id FROM cur_producto p
  WHERE p.marca_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM productomarca x WHERE x.enterprise = p.enterprise AND x.id = p.marca_id)
  UNION ALL
  SELECT 'missing_ledger_entry', m.enterprise, m.poliza_ptr_id FROM cur_mov m
  WHERE NOT EXISTS (SELECT 1 FROM poliza x WHERE x.enterprise = m.enterprise AND x.id = m.poliza_ptr_id)
  UNION ALL
  SELECT 'null_header', enterprise, id FROM cur_det WHERE movimiento_id IS NULL
  UNION ALL
  SELECT 'unknown_header', d.enterprise, d.id FROM cur_det d
  WHERE d.movimiento_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cur_mov m WHERE m.enterprise = d.enterprise AND m.poliza_ptr_id = d.movimiento_id)
  UNION ALL
  SELECT 'null_product', enterprise, id FROM cur_det WHERE producto_id IS NULL
  UNION ALL
  SELECT 'unknown_product', d.enterprise, d.id FROM cur_det d
  WHERE d.producto_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cur_producto p WHERE p.enterprise = d.enterprise AND p.id = d.producto_id)
)
