-- Family, subfamily and brand rows as stored in the warehouse, names unchanged.
SELECT DISTINCT 'family' AS kind, enterprise, id AS id_admin, nombre AS name FROM linea
UNION ALL SELECT DISTINCT 'subfamily', enterprise, id, nombre FROM sublinea
UNION ALL SELECT DISTINCT 'brand', enterprise, id, nombre FROM productomarca
