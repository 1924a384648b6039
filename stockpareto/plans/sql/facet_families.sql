-- Family names used by at least one product, one per case/accent class.
SELECT min(f.nombre) AS name
FROM (SELECT DISTINCT enterprise, id, nombre FROM linea) f
WHERE EXISTS (SELECT 1 FROM product p WHERE p.enterprise = f.enterprise AND p.family_id = f.id)
  AND f.nombre IS NOT NULL AND trim(f.nombre) <> ''
GROUP BY strip_accents(lower(f.nombre))
