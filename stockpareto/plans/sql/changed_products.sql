-- Current products created or modified strictly after the company's last product load.
, s AS (SELECT enterprise, max(created_at) AS since FROM table_update WHERE table_name = 'product' GROUP BY ALL)
SELECT p.enterprise, p.id, p.codigo, p.descripcion, p.creado, p.modificado, p.marca_id, p.linea_id, p.sublinea_id
FROM cur_producto p LEFT JOIN s ON s.enterprise = p.enterprise
WHERE p.creado IS NOT NULL
  AND (s.since IS NULL OR p.creado > s.since OR coalesce(p.modificado > s.since, false))
