WITH {{clean_fact_ctes}}
SELECT 'training' AS view, count(*) AS rows, count(DISTINCT student_key) AS students FROM clean WHERE NOT is_future_school_year
UNION ALL
SELECT 'actual_headcount' AS view, count(*) AS rows, count(DISTINCT student_key) AS students FROM clean WHERE NOT is_future_school_year AND NOT is_zero_day_enrollment
UNION ALL
SELECT 'entry_grade' AS view, count(*) AS rows, count(DISTINCT student_key) AS students FROM clean WHERE is_entry_grade
UNION ALL
SELECT 'current' AS view, count(*) AS rows, count(DISTINCT student_key) AS students FROM clean WHERE is_currently_enrolled
