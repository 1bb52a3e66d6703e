WITH {{clean_fact_ctes}}
SELECT * FROM clean
