-- uses group_views. Catalog of each warehouse product after applying the mapping.
SELECT enterprise, id_admin, code, catalog FROM prodcat
