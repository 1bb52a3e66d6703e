WITH t AS (SELECT count(*) AS n, count(enrollment_annualized_key) AS f0, count(DISTINCT enrollment_annualized_key) AS d0, count(student_key) AS f1, count(DISTINCT student_key) AS d1, count(school_key) AS f2, count(DISTINCT school_key) AS d2, count(school_year) AS f3, count(DISTINCT school_year) AS d3, count(sys_delete_status) AS f4, count(DISTINCT sys_delete_status) AS d4, count(source_enrollment_entry_date) AS f5, count(DISTINCT source_enrollment_entry_date) AS d5, count(source_enrollment_exit_date) AS f6, count(DISTINCT source_enrollment_exit_date) AS d6, count(enrollment_annualized_start_date) AS f7, count(DISTINCT enrollment_annualized_start_date) AS d7, count(enrollment_annualized_exit_date) AS f8, count(DISTINCT enrollment_annualized_exit_date) AS d8, count(exit_calendar_date_key) AS f9, count(DISTINCT exit_calendar_date_key) AS d9, count(exit_school_date_key) AS f10, count(DISTINCT exit_school_date_key) AS d10, count(entry_grade_level) AS f11, count(DISTINCT entry_grade_level) AS d11, count(exit_grade_level) AS f12, count(DISTINCT exit_grade_level) AS d12, count(entry_code) AS f13, count(DISTINCT entry_code) AS d13, count(entry_code_description) AS f14, count(DISTINCT entry_code_description) AS d14, count(exit_code) AS f15, count(DISTINCT exit_code) AS d15, count(exit_code_description) AS f16, count(DISTINCT exit_code_description) AS d16, count(entry_reason) AS f17, count(DISTINCT entry_reason) AS d17, count(exit_reason) AS f18, count(DISTINCT exit_reason) AS d18, count(current_enrollment_indicator) AS f19, count(DISTINCT current_enrollment_indicator) AS d19, count(enrollment_type) AS f20, count(DISTINCT enrollment_type) AS d20, count(enrollment_days) AS f21, count(DISTINCT enrollment_days) AS d21, count(last_updated_ts) AS f22, count(DISTINCT last_updated_ts) AS d22, count(created_ts) AS f23, count(DISTINCT created_ts) AS d23 FROM enrollment_raw),
profile AS (
SELECT 'enrollment_annualized_key' AS column_name, 'bigint' AS data_type, n - f0 AS nulls, round(CAST(f0 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d0 AS distinct_values FROM t
UNION ALL
SELECT 'student_key' AS column_name, 'bigint' AS data_type, n - f1 AS nulls, round(CAST(f1 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d1 AS distinct_values FROM t
UNION ALL
SELECT 'school_key' AS column_name, 'bigint' AS data_type, n - f2 AS nulls, round(CAST(f2 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d2 AS distinct_values FROM t
UNION ALL
SELECT 'school_year' AS column_name, 'double' AS data_type, n - f3 AS nulls, round(CAST(f3 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d3 AS distinct_values FROM t
UNION ALL
SELECT 'sys_delete_status' AS column_name, 'int' AS data_type, n - f4 AS nulls, round(CAST(f4 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d4 AS distinct_values FROM t
UNION ALL
SELECT 'source_enrollment_entry_date' AS column_name, 'timestamp' AS data_type, n - f5 AS nulls, round(CAST(f5 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d5 AS distinct_values FROM t
UNION ALL
SELECT 'source_enrollment_exit_date' AS column_name, 'timestamp' AS data_type, n - f6 AS nulls, round(CAST(f6 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d6 AS distinct_values FROM t
UNION ALL
SELECT 'enrollment_annualized_start_date' AS column_name, 'timestamp' AS data_type, n - f7 AS nulls, round(CAST(f7 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d7 AS distinct_values FROM t
UNION ALL
SELECT 'enrollment_annualized_exit_date' AS column_name, 'timestamp' AS data_type, n - f8 AS nulls, round(CAST(f8 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d8 AS distinct_values FROM t
UNION ALL
SELECT 'exit_calendar_date_key' AS column_name, 'int' AS data_type, n - f9 AS nulls, round(CAST(f9 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d9 AS distinct_values FROM t
UNION ALL
SELECT 'exit_school_date_key' AS column_name, 'int' AS data_type, n - f10 AS nulls, round(CAST(f10 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d10 AS distinct_values FROM t
UNION ALL
SELECT 'entry_grade_level' AS column_name, 'string' AS data_type, n - f11 AS nulls, round(CAST(f11 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d11 AS distinct_values FROM t
UNION ALL
SELECT 'exit_grade_level' AS column_name, 'string' AS data_type, n - f12 AS nulls, round(CAST(f12 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d12 AS distinct_values FROM t
UNION ALL
SELECT 'entry_code' AS column_name, 'string' AS data_type, n - f13 AS nulls, round(CAST(f13 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d13 AS distinct_values FROM t
UNION ALL
SELECT 'entry_code_description' AS column_name, 'string' AS data_type, n - f14 AS nulls, round(CAST(f14 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d14 AS distinct_values FROM t
UNION ALL
SELECT 'exit_code' AS column_name, 'string' AS data_type, n - f15 AS nulls, round(CAST(f15 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d15 AS distinct_values FROM t
UNION ALL
SELECT 'exit_code_description' AS column_name, 'string' AS data_type, n - f16 AS nulls, round(CAST(f16 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d16 AS distinct_values FROM t
UNION ALL
SELECT 'entry_reason' AS column_name, 'string' AS data_type, n - f17 AS nulls, round(CAST(f17 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d17 AS distinct_values FROM t
UNION ALL
SELECT 'exit_reason' AS column_name, 'string' AS data_type, n - f18 AS nulls, round(CAST(f18 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d18 AS distinct_values FROM t
UNION ALL
SELECT 'current_enrollment_indicator' AS column_name, 'string' AS data_type, n - f19 AS nulls, round(CAST(f19 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d19 AS distinct_values FROM t
UNION ALL
SELECT 'enrollment_type' AS column_name, 'string' AS data_type, n - f20 AS nulls, round(CAST(f20 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d20 AS distinct_values FROM t
UNION ALL
SELECT 'enrollment_days' AS column_name, 'int' AS data_type, n - f21 AS nulls, round(CAST(f21 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d21 AS distinct_values FROM t
UNION ALL
SELECT 'last_updated_ts' AS column_name, 'timestamp' AS data_type, n - f22 AS nulls, round(CAST(f22 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d22 AS distinct_values FROM t
UNION ALL
SELECT 'created_ts' AS column_name, 'timestamp' AS data_type, n - f23 AS nulls, round(CAST(f23 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, d23 AS distinct_values FROM t
)
SELECT * FROM profile
