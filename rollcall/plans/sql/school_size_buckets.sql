WITH {{clean_fact_ctes}},
sizes AS (SELECT school_key, count(DISTINCT student_key) AS students FROM clean WHERE school_key IS NOT NULL GROUP BY 1),
banded AS (SELECT *, CASE WHEN students > 0 AND students <= 5 THEN '1-5' WHEN students > 5 AND students <= 10 THEN '6-10'
            WHEN students > 10 AND students <= 20 THEN '11-20' WHEN students > 20 AND students <= 50 THEN '21-50'
            WHEN students > 50 AND students <= 100 THEN '51-100' WHEN students > 100 THEN '100+' END AS size_bucket FROM sizes)
SELECT size_bucket, count(*) AS schools, avg(students) AS avg_students, CAST(sum(students) AS BIGINT) AS total_students
FROM banded WHERE size_bucket IS NOT NULL GROUP BY size_bucket
