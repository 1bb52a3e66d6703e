SELECT lower(regexp_replace(school_name, '^\s+|\s+$', '', 'g')) AS name_norm,
       count(DISTINCT school_key) AS schools, min(school_key) AS min_key, max(school_key) AS max_key
FROM school_dim GROUP BY 1 HAVING count(DISTINCT school_key) > 1
