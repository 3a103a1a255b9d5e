-- Centre, spread and quantiles of year, price and mileage. (DuckDB)
SELECT
    variable,
    count(x) AS n,
    count(*) - count(x) AS n_missing,
    min(x) AS minimum,
    quantile_cont(x, 0.01) AS p01,
    quantile_cont(x, 0.2) AS p20,
    quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.4) AS p40,
    quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.6) AS p60,
    quantile_cont(x, 0.75) AS q3,
    quantile_cont(x, 0.8) AS p80,
    quantile_cont(x, 0.99) AS p99,
    max(x) AS maximum,
    avg(x) AS mean,
    maximum - minimum AS range_width,
    q3 - q1 AS iqr,
    var_samp(x) AS variance,
    stddev_samp(x) AS sd
FROM (
    SELECT variable, value::DOUBLE AS x
    FROM used_cars UNPIVOT INCLUDE NULLS (value FOR variable IN (model_year, price, mileage))
)
GROUP BY variable
