WITH {{clean_fact_ctes}}
SELECT c.entry_grade_level, o.ord AS grade_ord,
       CASE WHEN c.entry_grade_level IN ('K', '9') THEN 'entry'
            WHEN c.entry_grade_level IN ('PE', 'PK') THEN 'pre_k'
            WHEN o.ord IS NOT NULL THEN 'standard' END AS grade_class,
       count(*) AS records, count(DISTINCT c.student_key) AS students
FROM clean c LEFT JOIN grade_order o ON c.entry_grade_level = o.label
GROUP BY c.entry_grade_level, o.ord
