-- uses group_views. One row per catalog class of the uploaded mapping, smallest spelling.
SELECT canonical AS name FROM canon
