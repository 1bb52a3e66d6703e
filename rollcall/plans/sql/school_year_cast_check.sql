WITH {{clean_fact_ctes}}
SELECT count(*) AS rows, count(*) FILTER (WHERE school_year IS NULL) AS null_before,
       count(*) FILTER (WHERE TRY_CAST(trunc(school_year) AS INTEGER) IS NULL) AS null_after,
       count(*) FILTER (WHERE school_year IS NOT NULL AND isfinite(school_year) AND school_year <> trunc(school_year)) AS non_whole,
       min(TRY_CAST(trunc(school_year) AS INTEGER)) AS min_year, max(TRY_CAST(trunc(school_year) AS INTEGER)) AS max_year
FROM live
