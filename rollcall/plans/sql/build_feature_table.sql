WITH {{clean_fact_ctes}},
{{feature_ctes}}
SELECT * FROM features
