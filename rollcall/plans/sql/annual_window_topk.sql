WITH {{clean_fact_ctes}},
windows AS (SELECT strftime(enrollment_annualized_start_date, '%Y-%m-%d') AS start_date,
                   strftime(enrollment_annualized_exit_date, '%Y-%m-%d') AS end_date, count(*) AS record_count
            FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY record_count DESC, start_date ASC NULLS FIRST, end_date ASC NULLS FIRST) AS rank
           FROM windows)
SELECT CAST(rank AS INTEGER) AS rank, start_date, end_date, record_count FROM ranked WHERE rank <= 15
