SELECT batch_id, change_op, count(*) AS changes, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM enrollment_feed GROUP BY ALL
