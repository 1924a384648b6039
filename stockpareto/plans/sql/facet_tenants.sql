-- Companies a user can choose.
SELECT display_name, schema_name FROM tenants
