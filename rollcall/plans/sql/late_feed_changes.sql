WITH snap AS (SELECT enrollment_annualized_key, max(last_updated_ts) AS snap_ts FROM enrollment_raw GROUP BY 1),
ch AS (SELECT change_id, enrollment_annualized_key, last_updated_ts,
              max(last_updated_ts) OVER (PARTITION BY enrollment_annualized_key ORDER BY change_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS feed_ts
       FROM enrollment_feed WHERE change_op IN ('U', 'I', 'D')),
j AS (SELECT ch.*, CASE WHEN snap.snap_ts IS NULL THEN feed_ts WHEN feed_ts IS NULL THEN snap.snap_ts
                        ELSE greatest(snap.snap_ts, feed_ts) END AS current_ts
      FROM ch LEFT JOIN snap USING (enrollment_annualized_key))
SELECT change_id, enrollment_annualized_key, last_updated_ts, current_ts,
       CAST(floor((epoch_us(current_ts) - epoch_us(last_updated_ts)) / 86400000000.0) AS INTEGER) AS lag_days
FROM j WHERE last_updated_ts < current_ts
