-- Box-plot figures of price and mileage. (DuckDB)
WITH boxed AS (
    SELECT
        variable,
        value::DOUBLE AS x,
        quantile_cont(value::DOUBLE, 0.25) OVER (PARTITION BY variable) AS q1,
        quantile_cont(value::DOUBLE, 0.75) OVER (PARTITION BY variable) AS q3,
        1.5 * (q3 - q1) AS reach
    FROM used_cars UNPIVOT (value FOR variable IN (price, mileage))
)
SELECT
    variable,
    count(*) AS n,
    min(x) FILTER (x >= q1 - reach) AS whisker_low,
    q1,
    median(x) AS median,
    q3,
    max(x) FILTER (x <= q3 + reach) AS whisker_high,
    count(*) FILTER (x < q1 - reach) AS n_low,
    count(*) FILTER (x > q3 + reach) AS n_high
FROM boxed
GROUP BY variable, q1, q3
