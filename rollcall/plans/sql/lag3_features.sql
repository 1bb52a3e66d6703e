WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT school_key, school_year, grade, grade_numeric, enrollment, lag1, lag2, lag3 FROM panel_features
