-- Pearson's test of model against conservative colour; the tail is the series of the incomplete
-- gamma function. (DuckDB)
WITH cars AS (
    SELECT model, coalesce(color IN ('Black', 'Gray', 'Silver', 'White'), false) AS conservative
    FROM used_cars
    WHERE model IS NOT NULL
), cells AS (
    SELECT model, level, count(*) FILTER (conservative = level) AS n
    FROM cars, (SELECT DISTINCT conservative AS level FROM cars)
    GROUP BY model, level
), expectations AS (
    SELECT
        n,
        sum(n) OVER (PARTITION BY model) * sum(n) OVER (PARTITION BY level) / sum(n) OVER () AS e,
        (count(DISTINCT model) OVER () - 1) * (count(DISTINCT level) OVER () - 1) AS df
    FROM cells
), test AS (
    SELECT
        coalesce(sum(n), 0)::BIGINT AS n,
        sum(greatest(abs(n - e) - if(df = 1, 0.5, 0), 0) ^ 2 / e) FILTER (df > 0) AS statistic,
        coalesce(max(df), 0)::INT AS degrees
    FROM expectations
), tails AS (
    SELECT
        *,
        1 - list_sum([
            exp((degrees / 2 + k) * ln(statistic / 2 + 1e-300) - statistic / 2
                - lgamma(degrees / 2 + k + 1))
            FOR k IN range(200 + 2 * statistic::BIGINT)
        ]) AS tail
    FROM test
)
SELECT n, statistic, degrees, if(tail < 1e-9, 0, tail) AS p_value FROM tails
