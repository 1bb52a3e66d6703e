WITH versions AS (
  SELECT enrollment_annualized_key, student_key, school_key, school_year, sys_delete_status, source_enrollment_entry_date, source_enrollment_exit_date, enrollment_annualized_start_date, enrollment_annualized_exit_date, exit_calendar_date_key, exit_school_date_key, entry_grade_level, exit_grade_level, entry_code, entry_code_description, exit_code, exit_code_description, entry_reason, exit_reason, current_enrollment_indicator, enrollment_type, enrollment_days, last_updated_ts, created_ts, CAST(NULL AS BIGINT) AS arrival, CAST(NULL AS VARCHAR) AS op FROM enrollment_raw
  UNION ALL
  SELECT enrollment_annualized_key, student_key, school_key, school_year, sys_delete_status, source_enrollment_entry_date, source_enrollment_exit_date, enrollment_annualized_start_date, enrollment_annualized_exit_date, exit_calendar_date_key, exit_school_date_key, entry_grade_level, exit_grade_level, entry_code, entry_code_description, exit_code, exit_code_description, entry_reason, exit_reason, current_enrollment_indicator, enrollment_type, enrollment_days, last_updated_ts, created_ts, change_id AS arrival, change_op AS op FROM enrollment_feed WHERE change_op IN ('U', 'I', 'D')
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY enrollment_annualized_key, last_updated_ts ORDER BY arrival DESC NULLS LAST, created_ts DESC NULLS LAST, student_key DESC NULLS LAST, school_key DESC NULLS LAST, school_year DESC NULLS LAST, sys_delete_status DESC NULLS LAST, source_enrollment_entry_date DESC NULLS LAST, source_enrollment_exit_date DESC NULLS LAST, enrollment_annualized_start_date DESC NULLS LAST, enrollment_annualized_exit_date DESC NULLS LAST, exit_calendar_date_key DESC NULLS LAST, exit_school_date_key DESC NULLS LAST, entry_grade_level DESC NULLS LAST, exit_grade_level DESC NULLS LAST, entry_code DESC NULLS LAST, entry_code_description DESC NULLS LAST, exit_code DESC NULLS LAST, exit_code_description DESC NULLS LAST, entry_reason DESC NULLS LAST, exit_reason DESC NULLS LAST, current_enrollment_indicator DESC NULLS LAST, enrollment_type DESC NULLS LAST, enrollment_days DESC NULLS LAST) AS rn FROM versions),
kept AS (SELECT *, lead(last_updated_ts) OVER (PARTITION BY enrollment_annualized_key ORDER BY last_updated_ts NULLS FIRST) AS valid_to FROM ranked WHERE rn = 1)
SELECT enrollment_annualized_key, student_key, school_key, school_year, sys_delete_status, source_enrollment_entry_date, source_enrollment_exit_date, enrollment_annualized_start_date, enrollment_annualized_exit_date, exit_calendar_date_key, exit_school_date_key, entry_grade_level, exit_grade_level, entry_code, entry_code_description, exit_code, exit_code_description, entry_reason, exit_reason, current_enrollment_indicator, enrollment_type, enrollment_days, last_updated_ts, created_ts, valid_to FROM kept WHERE coalesce(op <> 'D', true)
