-- uses group_views. Groups with all three keys and the first year any member existed.
SELECT enterprise, catalog, family_id, subfamily_id, CAST(first_year AS INTEGER) AS first_year,
       CAST(n_products AS BIGINT) AS n_products
FROM grp
