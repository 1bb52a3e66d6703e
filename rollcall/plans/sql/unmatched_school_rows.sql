WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT school_key, count(*) AS feature_rows, min(school_year) AS first_year, max(school_year) AS last_year
FROM features f WHERE NOT EXISTS (SELECT 1 FROM school_dim d WHERE d.school_key = f.school_key)
GROUP BY school_key
