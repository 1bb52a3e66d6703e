WITH {{clean_fact_ctes}},
{{feature_ctes}},
t AS (SELECT count(*) AS n, count(same_grade_last_year) AS f0, count(same_grade_2yr_ago) AS f1, count(feeder_grade_last_year) AS f2, count(school_total_enrollment) AS f3 FROM features)
SELECT 'same_grade_last_year' AS column_name, round(CAST(f0 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, round(CAST(f0 AS DOUBLE) / nullif(n, 0) * 100, 2) > 80 AS ok FROM t
UNION ALL
SELECT 'same_grade_2yr_ago' AS column_name, round(CAST(f1 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, round(CAST(f1 AS DOUBLE) / nullif(n, 0) * 100, 2) > 80 AS ok FROM t
UNION ALL
SELECT 'feeder_grade_last_year' AS column_name, round(CAST(f2 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, round(CAST(f2 AS DOUBLE) / nullif(n, 0) * 100, 2) > 80 AS ok FROM t
UNION ALL
SELECT 'school_total_enrollment' AS column_name, round(CAST(f3 AS DOUBLE) / nullif(n, 0) * 100, 2) AS fill_pct, round(CAST(f3 AS DOUBLE) / nullif(n, 0) * 100, 2) > 80 AS ok FROM t
