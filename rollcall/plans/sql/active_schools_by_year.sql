WITH {{clean_fact_ctes}}
SELECT school_year, count(DISTINCT school_key) AS schools FROM clean GROUP BY school_year
