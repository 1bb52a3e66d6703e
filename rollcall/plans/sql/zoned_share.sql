SELECT attending_school_key, school_year, count(DISTINCT student_key) AS students,
       count(DISTINCT student_key) FILTER (WHERE zoned_school_key = attending_school_key) AS zoned_here,
       count(DISTINCT student_key) FILTER (WHERE zoned_school_key IS NULL) AS zoned_unknown,
       round(CAST(count(DISTINCT student_key) FILTER (WHERE zoned_school_key = attending_school_key) AS DOUBLE) / nullif(count(DISTINCT student_key), 0) * 100, 2) AS zoned_pct
FROM twentieth_day GROUP BY ALL
