-- Subfamily names of every product (blank family term), one per case/accent class.
SELECT min(s.nombre) AS name
FROM product p JOIN (SELECT DISTINCT enterprise, id, nombre FROM sublinea) s
  ON s.enterprise = p.enterprise AND s.id = p.subfamily_id
WHERE s.nombre IS NOT NULL AND trim(s.nombre) <> ''
GROUP BY strip_accents(lower(s.nombre))
