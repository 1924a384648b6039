-- The load log after a full sync at 2024-07-15: old rows plus one entry per company and loaded table.
SELECT enterprise, table_name, created_at, affected_rows FROM table_update
UNION ALL
SELECT enterprise, table_name, TIMESTAMP '2024-07-15 00:00:00', CAST(n AS INTEGER) FROM (
  SELECT enterprise, 'product' AS table_name, count(*) AS n FROM product GROUP BY ALL
  UNION ALL SELECT enterprise, 'movements', count(*) FROM hdr GROUP BY ALL
  UNION ALL SELECT enterprise, 'movements_detail', count(*) FROM cur_det GROUP BY ALL
) WHERE n > 0
