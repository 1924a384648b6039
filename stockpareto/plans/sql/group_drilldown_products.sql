-- uses group_views. Products of the catalog of the group with the most members, first 1000.
, pnames AS (
  SELECT p.enterprise, p.id_admin AS product_id, p.code, p.description,
         f.nombre AS family_name, s.nombre AS subfamily_name, b.nombre AS brand_name, pc.catalog AS catalog_name
  FROM product p
  LEFT JOIN (SELECT DISTINCT enterprise, id, nombre FROM linea) f ON f.enterprise = p.enterprise AND f.id = p.family_id
  LEFT JOIN (SELECT DISTINCT enterprise, id, nombre FROM sublinea) s ON s.enterprise = p.enterprise AND s.id = p.subfamily_id
  LEFT JOIN (SELECT DISTINCT enterprise, id, nombre FROM productomarca) b ON b.enterprise = p.enterprise AND b.id = p.brand_id
  LEFT JOIN prodcat pc ON pc.enterprise = p.enterprise AND pc.id_admin = p.id_admin
),
top AS (
  SELECT enterprise, catalog FROM grp
  ORDER BY n_products DESC, enterprise, catalog, family_id, subfamily_id LIMIT 1
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY lower(code), enterprise, product_id) AS position,
         count(*) OVER () AS n
  FROM pnames WHERE enterprise = (SELECT enterprise FROM top) AND catalog_name IS NOT NULL AND contains(strip_accents(lower(catalog_name)), strip_accents(lower(trim((SELECT catalog FROM top)))))
)
SELECT enterprise, product_id, code, description, family_name, subfamily_name, brand_name, catalog_name,
       CAST(position AS BIGINT) AS position, 1 AS page,
       CAST(greatest(1, ceil(n / 1000)) AS BIGINT) AS n_pages,
       greatest(1, ceil(n / 1000)) > 1 AS has_next, false AS has_previous
FROM ordered WHERE position <= 1000
