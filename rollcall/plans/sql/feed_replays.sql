WITH g AS (
  SELECT change_id, batch_id,
         first_value(change_id) OVER w AS original_change_id, first_value(batch_id) OVER w AS original_batch_id
  FROM enrollment_feed
  WINDOW w AS (PARTITION BY enrollment_annualized_key, student_key, school_key, school_year, sys_delete_status, source_enrollment_entry_date, source_enrollment_exit_date, enrollment_annualized_start_date, enrollment_annualized_exit_date, exit_calendar_date_key, exit_school_date_key, entry_grade_level, exit_grade_level, entry_code, entry_code_description, exit_code, exit_code_description, entry_reason, exit_reason, current_enrollment_indicator, enrollment_type, enrollment_days, last_updated_ts, created_ts, change_op ORDER BY change_id)
)
SELECT change_id, original_change_id, batch_id, original_batch_id FROM g WHERE change_id <> original_change_id
