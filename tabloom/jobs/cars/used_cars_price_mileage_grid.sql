-- Listings per cell of mileage and price. (DuckDB)
SELECT
    floor(mileage / 5000) * 5000 AS mileage_from,
    floor(price / 500) * 500 AS price_from,
    count(*) AS n
FROM used_cars
WHERE mileage IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
