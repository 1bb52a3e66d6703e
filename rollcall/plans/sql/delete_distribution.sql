WITH {{clean_fact_ctes}},
counts AS (SELECT sys_delete_status, count(*) AS rows FROM dedup GROUP BY 1)
SELECT sys_delete_status, rows, round(CAST(rows AS DOUBLE) / nullif(sum(rows) OVER (), 0) * 100, 2) AS pct FROM counts
