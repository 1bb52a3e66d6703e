WITH {{clean_fact_ctes}}
SELECT count(*) AS records, count(DISTINCT student_key) AS students, count(DISTINCT school_key) AS schools,
       count(DISTINCT school_year) AS years, min(school_year) AS min_year, max(school_year) AS max_year FROM clean
