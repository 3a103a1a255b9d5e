-- Gaps filled with constants and the mean age. (DuckDB)
SELECT
    passenger_id,
    coalesce(nullif(cabin, ''), 'X') AS cabin,
    coalesce(nullif(embarked, ''), 'Unknown') AS embarked,
    if(isfinite(p.age), p.age, avg(p.age) FILTER (isfinite(p.age)) OVER ()) AS age,
    if(isfinite(p.age), 0, 1) AS age_mvi
FROM passengers AS p
