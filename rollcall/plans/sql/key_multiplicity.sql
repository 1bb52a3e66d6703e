SELECT rows_per_key, count(*) AS num_keys
FROM (SELECT enrollment_annualized_key, count(*) AS rows_per_key FROM enrollment_raw GROUP BY 1) GROUP BY rows_per_key
