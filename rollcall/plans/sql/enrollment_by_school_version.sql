WITH {{clean_fact_ctes}},
counts AS (SELECT school_key, school_year, count(DISTINCT student_key) AS students
           FROM clean WHERE NOT is_future_school_year GROUP BY ALL),
named AS (
  SELECT c.*, h.school_version_key, h.school_name, h.school_type,
         row_number() OVER (PARTITION BY c.school_key, c.school_year
                            ORDER BY h.valid_from DESC NULLS LAST, h.school_version_key DESC NULLS LAST) AS rn
  FROM counts c LEFT JOIN school_history h
    ON h.school_key = c.school_key
   AND h.valid_from <= make_timestamptz(c.school_year - 1, 9, 1, 0, 0, 0, 'UTC')
   AND (h.valid_to IS NULL OR h.valid_to > make_timestamptz(c.school_year - 1, 9, 1, 0, 0, 0, 'UTC')))
SELECT * EXCLUDE (rn) FROM named WHERE rn = 1
