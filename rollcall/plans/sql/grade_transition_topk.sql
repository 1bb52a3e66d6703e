WITH {{clean_fact_ctes}},
pairs AS (SELECT entry_grade_level, exit_grade_level, count(*) AS rows FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY rows DESC, entry_grade_level ASC NULLS FIRST,
                                             exit_grade_level ASC NULLS FIRST) AS rank FROM pairs)
SELECT CAST(rank AS INTEGER) AS rank, entry_grade_level, exit_grade_level, rows FROM ranked WHERE rank <= 20
