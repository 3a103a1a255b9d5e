-- Policies per grid cell for each pair of variables. (DuckDB)
WITH finite_values AS (
    SELECT
        member_id,
        variable,
        list_position(['age', 'est_value', 'miles_driven', 'expenses'], variable) AS place,
        CASE WHEN isfinite(value) THEN value END AS value
    FROM policies
    UNPIVOT INCLUDE NULLS (value FOR variable IN (age, est_value, miles_driven, expenses))
), cells AS (
    SELECT *, if(variable = 'age', 5, 5000) AS width, floor(value / width) * width AS start
    FROM finite_values
    WHERE value IS NOT NULL
)
SELECT
    x.variable AS variable_x,
    y.variable AS variable_y,
    x.start AS x_start,
    y.start AS y_start,
    count(*) AS n
FROM cells AS x JOIN cells AS y ON x.member_id = y.member_id AND x.place < y.place
GROUP BY ALL
