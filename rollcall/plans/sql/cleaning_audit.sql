WITH {{clean_fact_ctes}},
counts AS (SELECT (SELECT count(*) FROM enrollment_raw) AS raw,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollment_raw)) AS exact,
                  (SELECT count(*) FROM dedup) AS latest,
                  (SELECT count(*) FROM dedup WHERE sys_delete_status IS NOT NULL AND sys_delete_status <> 0) AS deleted,
                  (SELECT count(*) FROM dedup WHERE sys_delete_status IS NULL) AS null_status,
                  (SELECT count(*) FROM clean) AS final),
steps AS (
  SELECT 1 AS step_order, 'exact_duplicates' AS step, raw AS rows_before, exact AS rows_after FROM counts
  UNION ALL SELECT 2, 'older_versions', exact, latest FROM counts
  UNION ALL SELECT 3, 'deleted', latest, latest - deleted FROM counts
  UNION ALL SELECT 4, 'null_status', latest - deleted, latest - deleted - null_status FROM counts
  UNION ALL SELECT 5, 'invalid_dates', latest - deleted - null_status, final FROM counts)
SELECT CAST(step_order AS INTEGER) AS step_order, step, rows_before, rows_after, rows_before - rows_after AS removed,
       round(CAST(rows_before - rows_after AS DOUBLE) / nullif(rows_before, 0) * 100, 2) AS removed_pct FROM steps
