WITH {{clean_fact_ctes}},
counts AS (SELECT exit_code, exit_code_description, count(*) AS rows FROM clean GROUP BY ALL)
SELECT exit_code, exit_code_description, rows, round(CAST(rows AS DOUBLE) / nullif(sum(rows) OVER (), 0) * 100, 2) AS pct FROM counts
