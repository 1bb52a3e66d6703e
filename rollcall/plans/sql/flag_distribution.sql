WITH {{clean_fact_ctes}},
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_future_school_year) AS t0, count(*) FILTER (WHERE is_entry_grade) AS t1, count(*) FILTER (WHERE is_zero_day_enrollment) AS t2, count(*) FILTER (WHERE is_currently_enrolled) AS t3 FROM clean)
SELECT 'is_future_school_year' AS flag, t0 AS true_rows, round(CAST(t0 AS DOUBLE) / nullif(n, 0) * 100, 2) AS pct FROM t
UNION ALL
SELECT 'is_entry_grade' AS flag, t1 AS true_rows, round(CAST(t1 AS DOUBLE) / nullif(n, 0) * 100, 2) AS pct FROM t
UNION ALL
SELECT 'is_zero_day_enrollment' AS flag, t2 AS true_rows, round(CAST(t2 AS DOUBLE) / nullif(n, 0) * 100, 2) AS pct FROM t
UNION ALL
SELECT 'is_currently_enrolled' AS flag, t3 AS true_rows, round(CAST(t3 AS DOUBLE) / nullif(n, 0) * 100, 2) AS pct FROM t
