-- Brand names of every company, one per case/accent class.
SELECT min(nombre) AS name FROM productomarca
WHERE nombre IS NOT NULL AND trim(nombre) <> ''
GROUP BY strip_accents(lower(nombre))
