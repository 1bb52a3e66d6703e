WITH {{clean_fact_ctes}},
ranked AS (SELECT *, row_number() OVER (
    PARTITION BY student_key, school_key, school_year
    ORDER BY coalesce(enrollment_type = 'PRIMARY', false) DESC, is_currently_enrolled DESC,
             source_enrollment_entry_date DESC NULLS LAST, enrollment_annualized_key DESC) AS rn FROM clean)
SELECT student_key, school_key, school_year, enrollment_annualized_key, enrollment_type, is_currently_enrolled,
       source_enrollment_entry_date FROM ranked WHERE rn = 1
