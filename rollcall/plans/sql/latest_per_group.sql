WITH {{clean_fact_ctes}},
{{feature_ctes}},
ranked AS (SELECT *, row_number() OVER (PARTITION BY school_key, grade ORDER BY school_year DESC) AS rn FROM training)
SELECT school_key, grade, school_year, enrollment, school_year < (SELECT max(school_year) FROM training) AS is_stale
FROM ranked WHERE rn = 1
