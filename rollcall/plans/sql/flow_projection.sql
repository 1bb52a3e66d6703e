WITH RECURSIVE bounds AS (
  SELECT greatest(max(school_year) - 9, min(school_year) + 1) AS first, max(school_year) AS last FROM twentieth_day),
present AS (
  SELECT student_key, school_year, attending_school_key AS school,
         CASE WHEN ltrim(upper(trim(grade_level)), '0') IN ('PE', 'PK', 'K', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12')
              THEN ltrim(upper(trim(grade_level)), '0') ELSE '' END AS grade
  FROM twentieth_day
  QUALIFY row_number() OVER (PARTITION BY student_key, school_year ORDER BY snapshot_date DESC, snapshot_row_id DESC) = 1),
years AS (SELECT unnest(range(first, last + 1)) AS y FROM bounds),
origins AS (
  SELECT f.school, f.grade, t.school AS to_school, t.grade AS to_grade FROM years JOIN present f ON f.school_year = y - 1
  LEFT JOIN present t ON t.student_key = f.student_key AND t.school_year = y),
shares AS (
  SELECT *, moved / sum(moved) OVER (PARTITION BY school, grade) AS share FROM (SELECT *, count(*) AS moved FROM origins GROUP BY ALL)),
newcomers AS (
  SELECT school, grade, count(*) / (SELECT count(*) FROM years) AS students FROM years JOIN present t ON t.school_year = y
  WHERE NOT EXISTS (FROM present f WHERE f.student_key = t.student_key AND f.school_year = y - 1) GROUP BY school, grade),
born AS (SELECT birth_year + 6 AS y, births FROM city_births QUALIFY row_number() OVER (PARTITION BY birth_year ORDER BY revision DESC, published_ts DESC) = 1),
usual AS (SELECT avg(births) AS births FROM born JOIN years USING (y)),
ahead AS (SELECT unnest(range(last + 1, last + 6)) AS y FROM bounds),
arrivals AS (
  SELECT ahead.y, school, grade,
         students * CASE WHEN grade = 'K' THEN coalesce(nullif(born.births, 0) / nullif(usual.births, 0), 1) ELSE 1 END AS students
  FROM newcomers, usual, ahead LEFT JOIN born USING (y)),
next_grade AS (
  SELECT unnest(['PE', 'PK', 'K', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11']) AS grade,
         unnest(['PK', 'K', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12']) AS above),
steps AS (
  SELECT school, grade, to_school, to_grade, share FROM shares
  UNION ALL
  SELECT school, grade, school, above, 1 FROM (SELECT DISTINCT s.school, g.grade, g.above FROM present s, next_grade g)
  WHERE (school, grade) NOT IN (SELECT (school, grade) FROM shares)),
projected AS (
  SELECT last AS y, school, grade, count(*)::DOUBLE AS students FROM present JOIN bounds ON school_year = last GROUP BY ALL
  UNION ALL
  SELECT y, school, grade, sum(students) FROM (
    SELECT p.y + 1 AS y, to_school AS school, to_grade AS grade, students * share AS students
    FROM projected p JOIN steps USING (school, grade) WHERE to_school IS NOT NULL
    UNION ALL
    SELECT a.y, a.school, a.grade, a.students FROM arrivals a WHERE a.y = (SELECT max(y) + 1 FROM projected))
  WHERE y <= (SELECT last + 5 FROM bounds) GROUP BY ALL)
SELECT school AS school_key, nullif(grade, '') AS grade, y AS school_year, students AS projection
FROM projected WHERE y > (SELECT last FROM bounds) AND students > 0
