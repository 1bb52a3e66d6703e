WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT f.school_key, f.grade, f.school_year, f.feeder_grade_last_year, p.enrollment AS expected
FROM features f LEFT JOIN panel p ON p.school_key = f.school_key AND p.grade_numeric = f.grade_numeric - 1
                                  AND p.school_year = f.school_year - 1
WHERE f.feeder_grade_last_year IS DISTINCT FROM p.enrollment
