WITH {{clean_fact_ctes}},
official AS (SELECT attending_school_key AS school_key, school_year, count(DISTINCT student_key) AS official
             FROM twentieth_day WHERE school_year BETWEEN 2008 AND 2026 GROUP BY ALL),
fact AS (SELECT school_key, school_year, count(DISTINCT student_key) AS fact FROM clean
         WHERE enrollment_type = 'PRIMARY' AND NOT is_zero_day_enrollment AND school_key IS NOT NULL
           AND school_year BETWEEN 2008 AND 2026 GROUP BY ALL)
SELECT coalesce(o.school_key, f.school_key) AS school_key, coalesce(o.school_year, f.school_year) AS school_year,
       coalesce(o.official, 0) AS official, coalesce(f.fact, 0) AS fact, coalesce(f.fact, 0) - coalesce(o.official, 0) AS difference
FROM official o FULL OUTER JOIN fact f ON o.school_key = f.school_key AND o.school_year = f.school_year
