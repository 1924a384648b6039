-- Latest load per registered company and loaded table.
, t AS (SELECT * FROM (VALUES ('product'), ('movements'), ('movements_detail')) v(table_name)),
l AS (SELECT enterprise, table_name, max(created_at) AS last_load FROM table_update GROUP BY ALL)
SELECT r.schema_name AS enterprise, t.table_name, l.last_load, l.last_load IS NULL AS full_load
FROM (SELECT DISTINCT schema_name FROM tenants) r CROSS JOIN t
LEFT JOIN l ON l.enterprise = r.schema_name AND l.table_name = t.table_name
