-- Survival by sex, class, both and childhood. (DuckDB)
WITH used AS (
    SELECT * FROM passengers WHERE survived IN (0, 1)
), stacked (breakdown, pclass, sex, child, survived) AS (
    SELECT 'pclass_sex', pclass, sex, NULL::INT, survived FROM used
    UNION ALL SELECT 'sex', NULL, sex, NULL, survived FROM used
    UNION ALL SELECT 'pclass', pclass, NULL, NULL, survived FROM used
    UNION ALL SELECT 'child', NULL, NULL, (age < 18)::INT, survived FROM used WHERE isfinite(age)
)
SELECT
    breakdown,
    pclass,
    sex,
    child,
    count(*) AS n,
    sum(survived)::BIGINT AS n_survived,
    avg(survived) AS survival_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY breakdown) AS share
FROM stacked
GROUP BY breakdown, pclass, sex, child
