-- Box-plot figures of age per cohort. (DuckDB)
WITH ages AS (
    SELECT age, unnest(['all', CASE survived WHEN 1 THEN 'survived' WHEN 0 THEN 'died' END]) cohort
    FROM passengers
    WHERE isfinite(age)
), boxes AS (
    SELECT
        cohort,
        quantile_cont(age, 0.25) AS q1,
        quantile_cont(age, 0.5) AS median,
        quantile_cont(age, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM ages
    GROUP BY cohort
)
SELECT
    cohort,
    count(*) AS n,
    min(age) FILTER (age >= low) AS whisker_low,
    q1,
    median,
    q3,
    max(age) FILTER (age <= high) AS whisker_high,
    count(*) FILTER (age < low) AS n_low,
    count(*) FILTER (age > high) AS n_high
FROM ages JOIN boxes USING (cohort)
GROUP BY cohort, q1, median, q3
