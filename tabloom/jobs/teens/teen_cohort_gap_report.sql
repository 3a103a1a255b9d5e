WITH cleaned AS (
  SELECT * EXCLUDE (profile_id, gender) REPLACE (CASE WHEN age BETWEEN 13 AND 20 THEN age END AS age)
  FROM teen_profiles
), long AS (
  SELECT unnest(['all', coalesce(gradyear::VARCHAR, 'unknown')]) AS cohort, variable, value
  FROM cleaned UNPIVOT INCLUDE NULLS (value FOR variable IN (* EXCLUDE (gradyear)))
), place AS (
  SELECT column_name AS variable, (row_number() OVER ())::INT AS column_no
  FROM (DESCRIBE teen_profiles)
)
SELECT cohort, variable, column_no, count(*) AS n, count(*) - count(value) AS n_missing,
  avg(value) AS mean_known, CASE WHEN count(value) = count(*) THEN avg(value) END AS mean_strict
FROM long JOIN place USING (variable)
GROUP BY ALL
