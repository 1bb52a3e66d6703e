WITH {{clean_fact_ctes}}
SELECT enrollment_annualized_key, student_key, school_key, school_year, source_enrollment_entry_date,
       source_enrollment_exit_date,
       CAST(date_diff('day', CAST(source_enrollment_exit_date AS DATE), CAST(source_enrollment_entry_date AS DATE)) AS INTEGER) AS gap_days
FROM unsentineled
WHERE source_enrollment_entry_date IS NOT NULL AND source_enrollment_exit_date IS NOT NULL
  AND source_enrollment_entry_date > source_enrollment_exit_date
