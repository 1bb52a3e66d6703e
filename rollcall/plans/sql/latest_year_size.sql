WITH {{clean_fact_ctes}},
latest AS (SELECT max(school_year) AS y FROM clean WHERE NOT is_future_school_year),
sizes AS (SELECT c.school_key, count(DISTINCT c.student_key) AS students
          FROM clean c JOIN latest l ON c.school_year = l.y GROUP BY c.school_key),
stats AS (SELECT avg(students) AS mean_students, median(students) AS median_students,
                 min(students) AS min_students, max(students) AS max_students FROM sizes),
vals AS (SELECT CAST(students AS DOUBLE) AS v FROM sizes),
bounds AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(CAST(floor((v.v - b.lo) / ((b.hi - b.lo) / 60)) AS INTEGER) + 1, 60) END AS bin
           FROM vals v CROSS JOIN bounds b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 60 + 1) t(i))
SELECT g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 60) AS bin_low, b.lo + g.bin * ((b.hi - b.lo) / 60) AS bin_high,
       coalesce(c.n, 0) AS schools, CAST((SELECT y FROM latest) AS INTEGER) AS school_year,
       s.mean_students, CAST(s.median_students AS DOUBLE) AS median_students, s.min_students, s.max_students
FROM grid g CROSS JOIN bounds b CROSS JOIN stats s LEFT JOIN counts c ON c.bin = g.bin
WHERE b.lo IS NOT NULL
