WITH {{clean_fact_ctes}}
SELECT enrollment_type, count(*) AS rows, coalesce(enrollment_type = 'PRIMARY', false) AS expected FROM clean GROUP BY 1
