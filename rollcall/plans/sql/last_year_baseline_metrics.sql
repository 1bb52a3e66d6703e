WITH {{clean_fact_ctes}},
{{feature_ctes}},
v AS (SELECT CAST(enrollment AS DOUBLE) AS a, CAST(same_grade_last_year AS DOUBLE) AS p FROM training
      WHERE school_year = (SELECT max(school_year) FROM training))
SELECT count(*) AS rows, sqrt(avg((p - a) * (p - a))) AS rmse, avg(abs(p - a)) AS mae,
       CASE WHEN var_pop(a) * count(a) > 0 THEN 1 - sum((p - a) * (p - a)) / (var_pop(a) * count(a)) END AS r2
FROM v
