-- Title, title group, cabin deck and age flags per passenger. (DuckDB)
SELECT
    passenger_id,
    nullif(regexp_extract(full_name, ', ([A-Za-z]+)\.', 1), '') AS title,
    CASE
        WHEN title IN ('Mr', 'Mrs', 'Master', 'Miss') THEN title
        WHEN title IN ('Ms', 'Mlle', 'Mme') THEN 'Miss'
        ELSE 'Other'
    END AS title_group,
    nullif(cabin[1], '') AS cabin_code,
    CASE WHEN isfinite(age) THEN (age >= 65)::INT END AS elderly,
    CASE WHEN isfinite(age) THEN (age < 18)::INT END AS child
FROM passengers
