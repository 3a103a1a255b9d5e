-- The outcomes' shares within each level of each category. (DuckDB)
SELECT
    predictor,
    level,
    defaulted AS actual,
    count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY predictor, level) AS share
FROM loans
UNPIVOT INCLUDE NULLS (
    level FOR predictor IN (
        checking_balance, credit_history, purpose, savings_balance, employment_duration,
        other_credit, housing, job, phone
    )
)
WHERE defaulted IN ('yes', 'no')
GROUP BY predictor, level, defaulted
