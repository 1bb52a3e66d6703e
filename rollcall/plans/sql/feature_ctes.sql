-- Common table expressions over the clean fact: panel, features and training rows.
panel AS (
  SELECT c.school_key, c.school_year, c.entry_grade_level AS grade, o.ord AS grade_numeric,
         count(DISTINCT c.student_key) AS enrollment
  FROM clean c JOIN grade_order o ON c.entry_grade_level = o.label
  WHERE NOT c.is_future_school_year
  GROUP BY ALL
),
panel_totals AS (
  SELECT school_key, school_year, CAST(sum(enrollment) AS BIGINT) AS total
  FROM panel WHERE school_key IS NOT NULL AND school_year IS NOT NULL GROUP BY ALL
),
panel_features AS (
  SELECT p.*,
    lag(p.enrollment, 1) OVER w AS lag1,
    lag(p.enrollment, 2) OVER w AS lag2,
    lag(p.enrollment, 3) OVER w AS lag3,
    f.enrollment AS feeder,
    t.total AS school_total
  FROM panel p
  LEFT JOIN panel f ON f.school_key = p.school_key AND f.grade_numeric = p.grade_numeric - 1
                   AND f.school_year = p.school_year - 1
  LEFT JOIN panel_totals t ON t.school_key = p.school_key AND t.school_year = p.school_year
  WINDOW w AS (PARTITION BY p.school_key, p.grade ORDER BY p.school_year ASC NULLS FIRST)
),
features AS (
  SELECT school_key, grade, grade_numeric, school_year, enrollment,
         lag1 AS same_grade_last_year, lag2 AS same_grade_2yr_ago,
         feeder AS feeder_grade_last_year, school_total AS school_total_enrollment
  FROM panel_features
  WHERE grade IN ('1', '2', '3', '4', '5', '6', '7', '8', '10', '11', '12') AND lag1 IS NOT NULL
),
training AS (
  SELECT f.school_key, d.school_name, f.grade, f.school_year, f.enrollment,
         coalesce(f.same_grade_last_year, 0) AS same_grade_last_year,
         coalesce(f.same_grade_2yr_ago, 0) AS same_grade_2yr_ago,
         coalesce(f.feeder_grade_last_year, 0) AS feeder_grade_last_year,
         coalesce(f.school_total_enrollment, 0) AS school_total_enrollment
  FROM features f JOIN school_dim d ON d.school_key = f.school_key
  WHERE f.school_key IS NOT NULL AND f.grade IS NOT NULL AND f.school_year IS NOT NULL AND f.enrollment IS NOT NULL
)
