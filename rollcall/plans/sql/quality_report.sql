WITH live AS (SELECT * FROM enrollment_raw WHERE sys_delete_status = 0),
fill AS (SELECT count(*) AS n, count(enrollment_annualized_key) AS f0, count(student_key) AS f1, count(school_key) AS f2, count(school_year) AS f3, count(sys_delete_status) AS f4, count(source_enrollment_entry_date) AS f5, count(source_enrollment_exit_date) AS f6, count(enrollment_annualized_start_date) AS f7, count(enrollment_annualized_exit_date) AS f8, count(exit_calendar_date_key) AS f9, count(exit_school_date_key) AS f10, count(entry_grade_level) AS f11, count(exit_grade_level) AS f12, count(entry_code) AS f13, count(entry_code_description) AS f14, count(exit_code) AS f15, count(exit_code_description) AS f16, count(entry_reason) AS f17, count(exit_reason) AS f18, count(current_enrollment_indicator) AS f19, count(enrollment_type) AS f20, count(enrollment_days) AS f21, count(last_updated_ts) AS f22, count(created_ts) AS f23 FROM enrollment_raw),
sparse AS (SELECT CAST(round(CAST(f0 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f1 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f2 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f3 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f4 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f5 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f6 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f7 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f8 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f9 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f10 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f11 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f12 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f13 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f14 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f15 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f16 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f17 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f18 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f19 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f20 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f21 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f22 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) + CAST(round(CAST(f23 AS DOUBLE) / nullif(n, 0) * 100, 2) < 50.0 AS INTEGER) AS k FROM fill),
mobile AS (SELECT count(*) AS k FROM (SELECT student_key, school_year FROM live GROUP BY ALL HAVING count(DISTINCT school_key) > 1)),
t AS (SELECT count(*) AS total_records, min(school_year) AS min_year, max(school_year) AS max_year,
             count(*) FILTER (WHERE enrollment_days = 0) AS zero_day_records,
             count(*) FILTER (WHERE school_year > 2026) AS future_records FROM live)
SELECT 'total_records' AS metric, CAST(total_records AS DOUBLE) AS value FROM t
UNION ALL SELECT 'unique_students', (SELECT count(*) FROM (SELECT DISTINCT student_key FROM live))
UNION ALL SELECT 'unique_schools', (SELECT count(*) FROM (SELECT DISTINCT school_key FROM live))
UNION ALL SELECT 'school_years', (SELECT count(*) FROM (SELECT DISTINCT school_year FROM live))
UNION ALL SELECT 'min_year', min_year FROM t
UNION ALL SELECT 'max_year', max_year FROM t
UNION ALL SELECT 'deleted_filtered', (SELECT count(*) FROM enrollment_raw WHERE sys_delete_status IS NULL OR sys_delete_status <> 0)
UNION ALL SELECT 'pk_duplicates', (SELECT count(*) - count(DISTINCT enrollment_annualized_key) FROM enrollment_raw)
UNION ALL SELECT 'sparse_columns', (SELECT k FROM sparse)
UNION ALL SELECT 'zero_day_records', zero_day_records FROM t
UNION ALL SELECT 'zero_day_pct', round(CAST(zero_day_records AS DOUBLE) / nullif(total_records, 0) * 100, 2) FROM t
UNION ALL SELECT 'future_records', future_records FROM t
UNION ALL SELECT 'mobile_students', (SELECT k FROM mobile)
