-- Warehouse product table after a full load.
SELECT enterprise, id_admin, code, description, create_date, family_id, subfamily_id, brand_id FROM product
