WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT p.school_key, p.school_year, p.grade, p.grade_numeric, p.enrollment, a.enrollment AS lag1, b.enrollment AS lag2
FROM panel p
LEFT JOIN panel a ON a.school_key = p.school_key AND a.grade = p.grade AND a.school_year = p.school_year - 1
LEFT JOIN panel b ON b.school_key = p.school_key AND b.grade = p.grade AND b.school_year = p.school_year - 2
