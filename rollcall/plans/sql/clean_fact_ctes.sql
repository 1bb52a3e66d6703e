-- Common table expressions: the clean enrollment fact, written independently in DuckDB SQL.
grade_order(label, ord) AS (VALUES ('PE', 0), ('PK', 1), ('K', 2), ('1', 3), ('2', 4), ('3', 5), ('4', 6), ('5', 7), ('6', 8), ('7', 9), ('8', 10), ('9', 11), ('10', 12), ('11', 13), ('12', 14)),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY enrollment_annualized_key ORDER BY last_updated_ts DESC NULLS LAST, created_ts DESC NULLS LAST, student_key DESC NULLS LAST, school_key DESC NULLS LAST, school_year DESC NULLS LAST, sys_delete_status DESC NULLS LAST, source_enrollment_entry_date DESC NULLS LAST, source_enrollment_exit_date DESC NULLS LAST, enrollment_annualized_start_date DESC NULLS LAST, enrollment_annualized_exit_date DESC NULLS LAST, exit_calendar_date_key DESC NULLS LAST, exit_school_date_key DESC NULLS LAST, entry_grade_level DESC NULLS LAST, exit_grade_level DESC NULLS LAST, entry_code DESC NULLS LAST, entry_code_description DESC NULLS LAST, exit_code DESC NULLS LAST, exit_code_description DESC NULLS LAST, entry_reason DESC NULLS LAST, exit_reason DESC NULLS LAST, current_enrollment_indicator DESC NULLS LAST, enrollment_type DESC NULLS LAST, enrollment_days DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM enrollment_raw)
  ) WHERE rn = 1
),
live AS (SELECT * FROM dedup WHERE sys_delete_status = 0),
typed AS (SELECT * REPLACE (TRY_CAST(trunc(school_year) AS INTEGER) AS school_year) FROM live),
unsentineled AS (
  SELECT * REPLACE (
    CASE WHEN year(source_enrollment_exit_date) = 9999 THEN NULL ELSE source_enrollment_exit_date END AS source_enrollment_exit_date,
    CASE WHEN year(enrollment_annualized_exit_date) = 9999 THEN NULL ELSE enrollment_annualized_exit_date END AS enrollment_annualized_exit_date,
    CASE WHEN source_enrollment_exit_date IS NULL OR year(source_enrollment_exit_date) = 9999 THEN NULL ELSE exit_calendar_date_key END AS exit_calendar_date_key,
    CASE WHEN source_enrollment_exit_date IS NULL OR year(source_enrollment_exit_date) = 9999 THEN NULL ELSE exit_school_date_key END AS exit_school_date_key)
  FROM typed
),
in_range AS (
  SELECT * FROM unsentineled
  WHERE NOT (source_enrollment_exit_date IS NOT NULL
             AND (source_enrollment_entry_date IS NULL OR source_enrollment_entry_date > source_enrollment_exit_date))
),
clean AS (
  SELECT * EXCLUDE (entry_reason, exit_reason, raw_duration),
    coalesce(school_year > 2026, false) AS is_future_school_year,
    coalesce(entry_grade_level IN ('K', '9'), false) AS is_entry_grade,
    coalesce(enrollment_days = 0, false) AS is_zero_day_enrollment,
    coalesce(current_enrollment_indicator = 'Yes', false) AS is_currently_enrolled,
    CAST(CASE WHEN raw_duration > 366 THEN 366 ELSE raw_duration END AS INTEGER) AS enrollment_duration_days
  FROM (
    SELECT *, date_diff('day', CAST(source_enrollment_entry_date AS DATE),
                        coalesce(CAST(source_enrollment_exit_date AS DATE), DATE '2026-06-01')) AS raw_duration
    FROM in_range
  )
)
