WITH {{clean_fact_ctes}},
y AS (SELECT school_year, count(DISTINCT student_key) AS students FROM clean WHERE school_year IS NOT NULL GROUP BY 1),
c AS (SELECT *, (students - lag(students) OVER (ORDER BY school_year)) / CAST(nullif(lag(students) OVER (ORDER BY school_year), 0) AS DOUBLE) * 100 AS yoy_pct FROM y)
SELECT school_year, students, yoy_pct,
       CASE WHEN abs(yoy_pct) > 10 THEN 'anomalous' WHEN abs(yoy_pct) > 5 THEN 'notable' END AS flag FROM c
