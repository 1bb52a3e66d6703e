WITH latest_births AS (
  SELECT birth_year, births, revision, status_note, coalesce(status_note = 'final', false) AS is_final FROM (
    SELECT *, row_number() OVER (PARTITION BY birth_year ORDER BY revision DESC, published_ts DESC,
                                 births DESC NULLS LAST, status_note DESC NULLS LAST) AS rn FROM city_births)
  WHERE rn = 1
),
k AS (SELECT school_year, count(DISTINCT student_key) AS k_students FROM twentieth_day WHERE grade_level = 'K' GROUP BY 1)
SELECT k.school_year, k.k_students, k.school_year - 6 AS birth_year, b.births,
       CAST(k.k_students AS DOUBLE) / nullif(b.births, 0) AS ratio
FROM k LEFT JOIN latest_births b ON b.birth_year = k.school_year - 6
