-- Model against conservative colour, with margins, shares and chi-square parts. (DuckDB)
WITH cars AS (
    SELECT model, coalesce(color IN ('Black', 'Gray', 'Silver', 'White'), false) AS conservative
    FROM used_cars
    WHERE model IS NOT NULL
), cells AS (
    SELECT model, conservative, sum(n)::BIGINT AS n
    FROM (SELECT *, 1 AS n FROM cars UNION ALL SELECT model, NOT conservative, 0 FROM cars)
    GROUP BY CUBE (model, conservative)
), totals AS (
    SELECT
        *,
        max(n) OVER (PARTITION BY model) AS row_total,
        max(n) OVER (PARTITION BY conservative) AS column_total,
        max(n) OVER () AS total
    FROM cells
)
SELECT
    model,
    conservative,
    n,
    n / nullif(row_total, 0) AS row_share,
    n / nullif(column_total, 0) AS column_share,
    n / nullif(total, 0) AS total_share,
    CASE WHEN model IS NOT NULL AND conservative IS NOT NULL
        THEN row_total * column_total / total
    END AS expected,
    (n - expected) ^ 2 / nullif(expected, 0) AS chi_square
FROM totals
