WITH RECURSIVE {{clean_fact_ctes}},
latest AS (SELECT school_key, merged_into_key FROM school_history WHERE school_key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY school_key
                                      ORDER BY valid_from DESC NULLS LAST, school_version_key DESC NULLS LAST) = 1),
link AS (SELECT * FROM latest WHERE merged_into_key IS NOT NULL),
walk(school_key, at_key, steps) AS (
  SELECT school_key, merged_into_key, 1 FROM link
  UNION ALL
  SELECT w.school_key, l.merged_into_key, steps + 1 FROM walk w JOIN link l ON l.school_key = w.at_key
  WHERE steps <= (SELECT count(*) FROM link)),
ends AS (SELECT DISTINCT school_key, at_key FROM walk WHERE at_key NOT IN (SELECT school_key FROM link))
SELECT coalesce(e.at_key, c.school_key) AS school_key, c.school_year, c.entry_grade_level AS grade,
       count(DISTINCT c.student_key) AS enrollment, count(DISTINCT c.school_key) AS source_schools
FROM clean c JOIN grade_order g ON g.label = c.entry_grade_level LEFT JOIN ends e ON e.school_key = c.school_key
WHERE NOT c.is_future_school_year
GROUP BY ALL
