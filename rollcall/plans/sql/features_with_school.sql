WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT f.school_key, f.grade, f.school_year, f.enrollment, f.same_grade_last_year, f.same_grade_2yr_ago,
       f.feeder_grade_last_year, f.school_total_enrollment, d.school_name, d.school_type, d.community_area
FROM features f LEFT JOIN school_dim d ON d.school_key = f.school_key
