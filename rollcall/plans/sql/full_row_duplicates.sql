WITH t AS (SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollment_raw)) AS distinct_rows
           FROM enrollment_raw)
SELECT total_rows, distinct_rows, total_rows - distinct_rows AS surplus_rows,
       round(CAST(total_rows - distinct_rows AS DOUBLE) / nullif(total_rows, 0) * 100, 2) AS surplus_pct FROM t
