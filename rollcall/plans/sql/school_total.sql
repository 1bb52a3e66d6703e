WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT p.school_key, p.school_year, p.grade, p.grade_numeric, p.enrollment, p.school_total, t.total AS prior_year_total
FROM panel_features p LEFT JOIN panel_totals t ON t.school_key = p.school_key AND t.school_year = p.school_year - 1
