WITH {{clean_fact_ctes}},
vals AS (SELECT CAST(enrollment_days AS DOUBLE) AS v FROM clean WHERE enrollment_days > 0),
bounds AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(CAST(floor((v.v - b.lo) / ((b.hi - b.lo) / 30)) AS INTEGER) + 1, 30) END AS bin
           FROM vals v CROSS JOIN bounds b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 30 + 1) t(i))
SELECT g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30) AS bin_low, b.lo + g.bin * ((b.hi - b.lo) / 30) AS bin_high,
       coalesce(c.n, 0) AS rows
FROM grid g CROSS JOIN bounds b LEFT JOIN counts c ON c.bin = g.bin
WHERE b.lo IS NOT NULL
