-- Each month's sales as they stood five days after its end, rebuilt month by month, against those known now.
, closes AS (
  SELECT DISTINCT CAST(date_trunc('month', fecha) AS DATE) AS month, date_trunc('month', fecha) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closed
  FROM movimientodetalle
), then_lines AS (
  SELECT c.month, d.* FROM closes c JOIN movimientodetalle d ON d.extracted_at <= c.closed
  QUALIFY row_number() OVER (PARTITION BY c.month, d.enterprise, d.id ORDER BY d.extracted_at DESC) = 1
), then_docs AS (
  SELECT c.month, m.* FROM closes c JOIN movimiento m ON m.extracted_at <= c.closed
  WHERE EXISTS (SELECT 1 FROM poliza p WHERE p.enterprise = m.enterprise AND p.id = m.poliza_ptr_id)
  QUALIFY row_number() OVER (PARTITION BY c.month, m.enterprise, m.poliza_ptr_id ORDER BY m.extracted_at DESC) = 1
), reported AS (
  SELECT l.enterprise, l.month, coalesce(sum(l.importe), 0) AS amount
  FROM then_lines l JOIN then_docs m ON m.month = l.month AND m.enterprise = l.enterprise AND m.poliza_ptr_id = l.movimiento_id
  WHERE date_trunc('month', l.fecha) = l.month AND m.tipo_movimiento = 2 AND NOT m.cancelado
  GROUP BY ALL
), known AS (
  SELECT l.enterprise, c.month, coalesce(sum(l.amount), 0) AS amount,
         coalesce(sum(l.amount) FILTER (NOT EXISTS (SELECT 1 FROM then_lines t WHERE t.month = c.month AND t.enterprise = l.enterprise AND t.id = l.id_admin)
                                        OR NOT EXISTS (SELECT 1 FROM then_docs t WHERE t.month = c.month AND t.enterprise = l.enterprise
                                                       AND t.poliza_ptr_id = l.movement_id)), 0) AS late
  FROM lines l JOIN closes c ON c.month = date_trunc('month', l.movement_detail_date)
  WHERE l.is_sale
  GROUP BY ALL
)
SELECT enterprise, month, coalesce(r.amount, 0) AS reported_amount, coalesce(k.late, 0) AS late_amount,
       coalesce(k.amount, 0) - coalesce(r.amount, 0) - coalesce(k.late, 0) AS corrected_amount, coalesce(k.amount, 0) AS current_amount
FROM reported r FULL JOIN known k USING (enterprise, month)
