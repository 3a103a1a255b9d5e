-- Counts, percentages and ranks of the levels of each category. (DuckDB)
WITH counts AS (
    SELECT variable, level, count(*) AS n, nullif(count(level), 0) AS n_valid
    FROM (SELECT model_year::VARCHAR AS model_year, model, color, transmission FROM used_cars)
    UNPIVOT INCLUDE NULLS (level FOR variable IN (model_year, model, color, transmission))
    GROUP BY variable, level
)
SELECT
    variable,
    level,
    n,
    100 * n / sum(n) OVER (PARTITION BY variable) AS percent_all,
    100 * n_valid / sum(n_valid) OVER (PARTITION BY variable) AS percent_valid,
    CASE WHEN level IS NOT NULL
        THEN rank() OVER (PARTITION BY variable ORDER BY n_valid DESC NULLS LAST)
    END::INT AS level_rank
FROM counts
