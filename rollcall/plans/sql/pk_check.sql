WITH k AS (SELECT enrollment_annualized_key, count(*) AS n FROM enrollment_raw GROUP BY 1)
SELECT sum(n) AS total_rows, count(*) AS distinct_keys, sum(n) - count(*) AS surplus_rows, max(n) AS max_rows_per_key,
       count(*) FILTER (WHERE n > 2) AS keys_over_two FROM k
