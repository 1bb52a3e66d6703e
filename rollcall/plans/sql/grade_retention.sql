-- Students of each school year and grade by their highest grade the next year.
WITH {{clean_fact_ctes}},
graded AS (
  SELECT c.student_key, c.school_year, max(o.ord) AS ord
  FROM clean c JOIN grade_order o ON c.entry_grade_level = o.label
  WHERE NOT c.is_future_school_year AND c.student_key IS NOT NULL AND c.school_year IS NOT NULL
  GROUP BY c.student_key, c.school_year
),
paired AS (
  SELECT g.school_year, g.ord, n.ord AS next_ord
  FROM graded g LEFT JOIN graded n ON n.student_key = g.student_key AND n.school_year = g.school_year + 1
)
SELECT p.school_year, o.label AS grade, p.ord AS grade_numeric, count(*) AS students,
       count(p.next_ord) AS with_next_year,
       count(*) FILTER (WHERE p.next_ord = p.ord) AS retained,
       count(*) FILTER (WHERE p.next_ord > p.ord) AS promoted,
       count(*) FILTER (WHERE p.next_ord < p.ord) AS demoted,
       round(CAST(count(*) FILTER (WHERE p.next_ord = p.ord) AS DOUBLE) / nullif(count(p.next_ord), 0) * 100, 2)
         AS retained_pct
FROM paired p JOIN grade_order o ON o.ord = p.ord
GROUP BY p.school_year, o.label, p.ord
