WITH {{clean_fact_ctes}}
SELECT count(*) AS non_null, min(enrollment_duration_days) AS min_days, max(enrollment_duration_days) AS max_days,
       avg(enrollment_duration_days) AS mean_days,
       CAST(quantile_disc(enrollment_duration_days, 0.5) AS INTEGER) AS median_days,
       count(*) FILTER (WHERE enrollment_duration_days < 0) AS negatives,
       count(*) FILTER (WHERE enrollment_duration_days > 3650) AS over_3650
FROM clean WHERE enrollment_duration_days IS NOT NULL
