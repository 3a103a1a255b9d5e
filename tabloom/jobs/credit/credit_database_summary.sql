-- Mean amount and ages of borrowers from 45, by outcome. (DuckDB)
SELECT
    defaulted,
    count(*) AS n,
    avg(amount) AS mean_amount,
    min(age) AS age_min,
    quantile_cont(age::DOUBLE, 0.25) AS age_q1,
    quantile_cont(age::DOUBLE, 0.5) AS age_median,
    avg(age) AS age_mean,
    quantile_cont(age::DOUBLE, 0.75) AS age_q3,
    max(age) AS age_max
FROM loans
WHERE age >= 45
GROUP BY defaulted
