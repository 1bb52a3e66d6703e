WITH latest_births AS (
  SELECT birth_year, births, revision, status_note, coalesce(status_note = 'final', false) AS is_final FROM (
    SELECT *, row_number() OVER (PARTITION BY birth_year ORDER BY revision DESC, published_ts DESC,
                                 births DESC NULLS LAST, status_note DESC NULLS LAST) AS rn FROM city_births)
  WHERE rn = 1
)
SELECT * FROM latest_births
