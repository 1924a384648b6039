-- uses group_views. Catalog names, one per case/accent class, blank names dropped.
SELECT canonical AS name FROM canon WHERE trim(canonical) <> ''
