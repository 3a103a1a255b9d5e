-- Pairwise correlations, each over its own finite values. (DuckDB)
WITH finite_values AS (
    SELECT
        member_id,
        variable,
        CASE WHEN isfinite(value) THEN value END AS value
    FROM policies
    UNPIVOT INCLUDE NULLS (value FOR variable IN (age, est_value, miles_driven, expenses))
)
SELECT
    x.variable AS variable_x,
    y.variable AS variable_y,
    count(x.value + y.value) AS n,
    CASE WHEN x.variable <> y.variable AND isfinite(corr(x.value, y.value))
        THEN corr(x.value, y.value)
    END AS correlation
FROM finite_values AS x JOIN finite_values AS y USING (member_id)
GROUP BY x.variable, y.variable
