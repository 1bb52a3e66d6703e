WITH {{clean_fact_ctes}},
t AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE year(source_enrollment_exit_date) = 9999) AS s1,
             count(*) FILTER (WHERE year(enrollment_annualized_exit_date) = 9999) AS s2 FROM live)
SELECT 'source_enrollment_exit_date' AS column_name, s1 AS sentinel_rows, round(CAST(s1 AS DOUBLE) / nullif(n, 0) * 100, 2) AS pct FROM t
UNION ALL
SELECT 'enrollment_annualized_exit_date', s2, round(CAST(s2 AS DOUBLE) / nullif(n, 0) * 100, 2) FROM t
