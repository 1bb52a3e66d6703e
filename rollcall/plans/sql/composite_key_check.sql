WITH {{clean_fact_ctes}},
g AS (SELECT student_key, school_key, school_year, count(*) AS rows FROM clean GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, student_key ASC NULLS FIRST, school_key ASC NULLS FIRST,
                                        school_year ASC NULLS FIRST) AS rank FROM g WHERE rows > 1)
SELECT CAST(rank AS INTEGER) AS rank, student_key, school_key, school_year, rows, (SELECT count(*) FROM g) AS total_groups
FROM r WHERE rank <= 20
