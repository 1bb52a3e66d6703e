-- Distinct students, schools and records per community area and non-future school year.
WITH {{clean_fact_ctes}}
SELECT d.community_area, c.school_year, count(DISTINCT c.student_key) AS students,
       count(DISTINCT c.school_key) AS schools, count(*) AS records
FROM clean c LEFT JOIN school_dim d ON d.school_key = c.school_key
WHERE NOT c.is_future_school_year
GROUP BY d.community_area, c.school_year
