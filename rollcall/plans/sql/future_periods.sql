WITH {{clean_fact_ctes}}
SELECT school_year, count(*) AS records, count(DISTINCT student_key) AS students FROM clean
WHERE school_year > 2026 GROUP BY school_year
