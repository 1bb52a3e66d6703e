WITH d AS (SELECT DISTINCT * FROM enrollment_raw),
r AS (SELECT enrollment_annualized_key, last_updated_ts,
             max(last_updated_ts) OVER (PARTITION BY enrollment_annualized_key) AS latest_ts FROM d)
SELECT enrollment_annualized_key, count(*) AS versions, min(last_updated_ts) AS min_last_updated_ts,
       max(last_updated_ts) AS max_last_updated_ts,
       count(*) FILTER (last_updated_ts = latest_ts) >= 2 AS tied_latest
FROM r GROUP BY 1 HAVING count(*) > 1
