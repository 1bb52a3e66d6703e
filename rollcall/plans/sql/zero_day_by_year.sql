WITH {{clean_fact_ctes}}
SELECT school_year, count(*) AS records, count(*) FILTER (WHERE enrollment_days = 0) AS zero_day,
       round(CAST(count(*) FILTER (WHERE enrollment_days = 0) AS DOUBLE) / nullif(count(*), 0) * 100, 2) AS pct
FROM clean GROUP BY school_year
