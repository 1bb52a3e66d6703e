WITH {{clean_fact_ctes}},
{{feature_ctes}},
m AS (SELECT max(school_year) AS mx FROM training)
SELECT 'train' AS split, min(school_year) AS first_year, max(school_year) AS last_year, count(*) AS rows
FROM training, m WHERE school_year <= m.mx - 1
UNION ALL
SELECT 'validate', max(m.mx), max(m.mx), count(*) FILTER (WHERE school_year = m.mx) FROM training, m
UNION ALL
SELECT 'forecast', max(m.mx) + 1, max(m.mx) + 1, (SELECT count(*) FROM (SELECT DISTINCT school_key, grade FROM training)) FROM m
