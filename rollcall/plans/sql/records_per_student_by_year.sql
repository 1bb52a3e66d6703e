WITH {{clean_fact_ctes}}
SELECT school_year, count(*) AS records, count(DISTINCT student_key) AS students,
       round(CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT student_key), 0), 3) AS ratio
FROM clean GROUP BY school_year
