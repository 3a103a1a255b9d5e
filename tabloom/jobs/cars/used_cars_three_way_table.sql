-- Listings for every combination of year, model and colour. (DuckDB)
SELECT model_year, model, color, sum(n)::BIGINT AS n
FROM (
    SELECT model_year, model, color, 1 AS n FROM used_cars
    UNION ALL
    SELECT model_year, model, color, 0
    FROM (SELECT DISTINCT model_year FROM used_cars),
        (SELECT DISTINCT model FROM used_cars),
        (SELECT DISTINCT color FROM used_cars)
)
GROUP BY model_year, model, color
