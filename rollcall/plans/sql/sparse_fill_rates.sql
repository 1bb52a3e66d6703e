WITH {{clean_fact_ctes}},
t AS (SELECT count(*) AS n, count(entry_reason) AS f1, count(exit_reason) AS f2 FROM in_range)
SELECT 'entry_reason' AS column_name, f1 AS non_null, round(CAST(f1 AS DOUBLE) / nullif(n, 0) * 100, 2) AS pct FROM t
UNION ALL
SELECT 'exit_reason', f2, round(CAST(f2 AS DOUBLE) / nullif(n, 0) * 100, 2) FROM t
