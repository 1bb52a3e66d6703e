SELECT school_key, entry_grade_level AS grade, school_year,
       count(DISTINCT student_key) AS enrollment_count, count(*) AS record_count,
       avg(enrollment_days) AS avg_enrollment_days,
       count(*) FILTER (WHERE entry_code = 'CONT') AS continuing_students,
       count(*) FILTER (WHERE entry_code IS NOT NULL AND entry_code <> 'CONT') AS new_entry_students,
       count(*) FILTER (WHERE current_enrollment_indicator = 'Yes') AS currently_enrolled,
       CASE WHEN entry_grade_level IN ('K', '9') THEN 1 ELSE 0 END AS is_entry_grade
FROM enrollment_raw
WHERE sys_delete_status = 0 AND enrollment_type = 'PRIMARY' AND school_year <= 2026
GROUP BY school_key, entry_grade_level, school_year
