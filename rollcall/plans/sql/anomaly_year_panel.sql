WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT school_key, school_year, grade, grade_numeric, enrollment,
       coalesce(school_year IN (2022, 2023, 2024), false) AS is_anomaly_year FROM panel
