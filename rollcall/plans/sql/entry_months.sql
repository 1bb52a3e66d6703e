WITH {{clean_fact_ctes}}
SELECT CAST(year(source_enrollment_entry_date) AS INTEGER) AS entry_year,
       CAST(month(source_enrollment_entry_date) AS INTEGER) AS entry_month, count(*) AS enrollments
FROM clean GROUP BY ALL
