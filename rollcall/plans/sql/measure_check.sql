WITH {{clean_fact_ctes}},
t AS (SELECT count(*) AS rows, min(enrollment_days) AS min_days, max(enrollment_days) AS max_days,
             avg(enrollment_days) AS mean_days, CAST(quantile_disc(enrollment_days, 0.5) AS INTEGER) AS median_days,
             count(*) FILTER (WHERE enrollment_days = 0) AS zero_rows,
             count(*) FILTER (WHERE enrollment_days < 0) AS negative_rows FROM clean)
SELECT *, round(CAST(zero_rows AS DOUBLE) / nullif(rows, 0) * 100, 2) AS zero_pct, round(CAST(zero_rows AS DOUBLE) / nullif(rows, 0) * 100, 2) > 10 AS zero_warning FROM t
