WITH {{clean_fact_ctes}},
t AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE source_enrollment_entry_date IS NOT NULL AND source_enrollment_exit_date IS NOT NULL) AS both_dates,
             count(*) FILTER (WHERE source_enrollment_entry_date > source_enrollment_exit_date) AS entry_after_exit,
             count(*) FILTER (WHERE source_enrollment_entry_date IS NULL AND source_enrollment_exit_date IS NOT NULL) AS null_entry_with_exit,
             count(*) FILTER (WHERE source_enrollment_exit_date IS NULL) AS open_ended
      FROM unsentineled)
SELECT *, entry_after_exit + null_entry_with_exit AS removed FROM t
