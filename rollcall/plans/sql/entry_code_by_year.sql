WITH {{clean_fact_ctes}}
SELECT school_year, entry_code, count(*) AS rows FROM clean GROUP BY ALL
