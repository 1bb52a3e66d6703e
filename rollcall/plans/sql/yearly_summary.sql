WITH {{clean_fact_ctes}}
SELECT school_year, count(*) AS records, count(DISTINCT student_key) AS students,
       count(DISTINCT school_key) AS schools, avg(enrollment_days) AS avg_days,
       round(CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT student_key), 0), 3) AS records_per_student,
       round(CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT student_key), 0), 3) > 1.15 AS transfer_flag
FROM clean GROUP BY school_year
