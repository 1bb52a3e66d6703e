WITH k AS (SELECT enrollment_annualized_key, count(*) AS rows FROM enrollment_raw GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, enrollment_annualized_key ASC NULLS FIRST) AS rank FROM k)
SELECT CAST(rank AS INTEGER) AS rank, enrollment_annualized_key, rows FROM r WHERE rank <= 20
