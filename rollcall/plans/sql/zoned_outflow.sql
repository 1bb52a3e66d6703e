SELECT zoned_school_key, school_year, count(DISTINCT student_key) AS residents,
       count(DISTINCT student_key) FILTER (WHERE attending_school_key <> zoned_school_key) AS attending_elsewhere,
       round(CAST(count(DISTINCT student_key) - count(DISTINCT student_key) FILTER (WHERE attending_school_key <> zoned_school_key) AS DOUBLE) / nullif(count(DISTINCT student_key), 0) * 100, 2) AS retention_pct
FROM twentieth_day WHERE zoned_school_key IS NOT NULL GROUP BY ALL
