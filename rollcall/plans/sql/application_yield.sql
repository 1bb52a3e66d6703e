WITH graded AS (SELECT *, ltrim(upper(trim(grade_level)), '0') AS grade FROM applications),
latest AS (
  SELECT * FROM graded WHERE grade IN ('K', '9')
  QUALIFY row_number() OVER (PARTITION BY student_key, school_key, school_year, grade
                             ORDER BY submitted_ts DESC NULLS LAST, application_id DESC NULLS LAST) = 1),
seen AS (SELECT DISTINCT student_key, attending_school_key AS school_key, school_year, true AS attends FROM twentieth_day),
counts AS (
SELECT school_key, grade, school_year, count(*) AS applicants,
       count(*) FILTER (choice_rank = 1) AS first_choice,
       count(*) FILTER (upper(status) IN ('OFFERED', 'ACCEPTED')) AS admitted,
       CASE WHEN school_year IN (SELECT school_year FROM twentieth_day WHERE school_year IS NOT NULL)
            THEN count(attends) END AS attending
FROM latest LEFT JOIN seen USING (student_key, school_key, school_year) GROUP BY school_key, grade, school_year)
SELECT *, attending / applicants AS yield_share FROM counts
