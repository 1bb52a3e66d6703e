WITH {{clean_fact_ctes}},
sizes AS (SELECT school_key, count(DISTINCT student_key) AS students, count(*) AS records,
                 count(DISTINCT school_year) AS years_active, count(DISTINCT entry_grade_level) AS grades_served
          FROM clean GROUP BY school_key),
ranked AS (SELECT *, row_number() OVER (ORDER BY students DESC, records DESC, school_key ASC NULLS FIRST) AS rank FROM sizes)
SELECT CAST(rank AS INTEGER) AS rank, school_key, students, records, years_active, grades_served FROM ranked WHERE rank <= 15
