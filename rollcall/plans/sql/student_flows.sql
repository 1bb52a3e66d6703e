WITH present AS (
  SELECT student_key, school_year, attending_school_key AS school, grade_level AS grade FROM twentieth_day
  WHERE student_key IS NOT NULL AND school_year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_key, school_year
                             ORDER BY snapshot_date DESC NULLS LAST, snapshot_row_id DESC NULLS LAST) = 1),
moves AS (
  SELECT coalesce(t.school_year, f.school_year + 1) AS school_year, f.school AS from_school_key,
         f.grade AS from_grade, t.school AS to_school_key
  FROM present f FULL JOIN present t ON t.student_key = f.student_key AND t.school_year = f.school_year + 1),
flows AS (
  SELECT *, count(*) AS students FROM moves
  WHERE school_year > (SELECT min(school_year) FROM twentieth_day)
    AND school_year <= (SELECT max(school_year) FROM twentieth_day)
  GROUP BY ALL)
SELECT *, CASE WHEN from_school_key IS NOT NULL
               THEN students / sum(students) OVER (PARTITION BY school_year, from_school_key, from_grade) END AS share
FROM flows
