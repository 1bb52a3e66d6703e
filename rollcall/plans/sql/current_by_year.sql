WITH {{clean_fact_ctes}}
SELECT school_year, count(DISTINCT student_key) AS students, count(DISTINCT school_key) AS schools
FROM clean WHERE current_enrollment_indicator = 'Yes' GROUP BY school_year
