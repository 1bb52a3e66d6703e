WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT p.school_key, p.grade, p.school_year, p.enrollment, f.enrollment AS prior,
       CAST(p.enrollment AS DOUBLE) / nullif(f.enrollment, 0) AS rate
FROM panel p JOIN panel f ON f.school_key = p.school_key AND f.grade_numeric = p.grade_numeric - 1
                          AND f.school_year = p.school_year - 1
