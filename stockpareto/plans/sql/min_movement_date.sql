-- Earliest header date over all companies.
SELECT min(movement_date) AS min_date FROM hdr
