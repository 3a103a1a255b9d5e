-- The female passengers, numbered by name. (DuckDB)
SELECT
    passenger_id,
    row_number() OVER (ORDER BY full_name NULLS LAST, passenger_id) AS line_no,
    full_name,
    CASE WHEN isfinite(age) THEN age END AS age
FROM passengers
WHERE sex = 'female'
