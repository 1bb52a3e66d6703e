WITH {{clean_fact_ctes}},
counts AS (SELECT current_enrollment_indicator, count(*) AS records, count(DISTINCT student_key) AS students FROM clean GROUP BY 1)
SELECT current_enrollment_indicator, records, students, round(CAST(records AS DOUBLE) / nullif(sum(records) OVER (), 0) * 100, 2) AS pct FROM counts
