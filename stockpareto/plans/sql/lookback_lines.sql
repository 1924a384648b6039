-- Current lines dated after the last line load minus five days, orphans included.
, s AS (SELECT enterprise, max(created_at) AS since FROM table_update WHERE table_name = 'movements_detail' GROUP BY ALL)
SELECT d.enterprise, d.id, d.fecha, d.movimiento_id
FROM cur_det d LEFT JOIN s ON s.enterprise = d.enterprise
WHERE s.since IS NULL OR d.fecha > s.since - INTERVAL 5 DAY
