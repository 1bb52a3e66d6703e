WITH {{clean_fact_ctes}},
pairs AS (SELECT student_key, school_year, count(DISTINCT school_key) AS n FROM clean GROUP BY ALL HAVING count(DISTINCT school_key) > 1)
SELECT school_year, count(*) AS mobile_students, max(n) AS max_schools FROM pairs GROUP BY school_year
