WITH {{clean_fact_ctes}},
grades AS (SELECT DISTINCT c.entry_grade_level, o.ord AS grade_ord FROM clean c JOIN grade_order o ON c.entry_grade_level = o.label),
years AS (SELECT DISTINCT school_year FROM clean WHERE school_year IS NOT NULL),
cells AS (SELECT c.entry_grade_level, c.school_year, count(DISTINCT c.student_key) AS students
          FROM clean c JOIN grade_order o ON c.entry_grade_level = o.label
          WHERE c.school_year IS NOT NULL GROUP BY ALL)
SELECT g.entry_grade_level, g.grade_ord, y.school_year, coalesce(cells.students, 0) AS students
FROM grades g CROSS JOIN years y
LEFT JOIN cells ON cells.entry_grade_level = g.entry_grade_level AND cells.school_year = y.school_year
