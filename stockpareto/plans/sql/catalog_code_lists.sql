-- uses group_views. Distinct codes listed under each catalog, sorted in code-point order.
, pairs AS (
  SELECT DISTINCT n.canonical AS catalog, c.code
  FROM codes c JOIN canon n ON n.ck = strip_accents(lower(c.catalog))
)
SELECT catalog, list(code ORDER BY code) AS codes, CAST(count(*) AS BIGINT) AS n_codes
FROM pairs GROUP BY catalog
