-- Fares binned by thresholds, even widths, quintiles and equal counts. (DuckDB)
WITH fares AS (
    SELECT
        passenger_id,
        fare AS x,
        ntile(5) OVER rising::INT AS tile5,
        ntile(11) OVER rising::INT AS tile11
    FROM passengers
    WHERE isfinite(fare)
    WINDOW rising AS (ORDER BY fare, passenger_id)
), placed AS (
    SELECT *, len([mark FOR mark IN marks IF mark <= x]) AS marks_reached
    FROM fares, (SELECT quantile_cont(x, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS marks FROM fares)
)
SELECT
    passenger_id,
    if(x >= 31, 1, 0) AS fare_firstclass,
    CASE WHEN x >= 31 THEN '1st Class' WHEN x >= 15 THEN '2nd Class' ELSE '3rd Class' END
        AS fare_class,
    CASE WHEN x >= 0 AND x < 550 THEN 1 + floor(x / 50) END::INT AS even_bin,
    CASE WHEN marks_reached BETWEEN 1 AND 5 THEN marks_reached END::INT AS quintile_bin,
    tile5,
    tile11
FROM passengers LEFT JOIN placed USING (passenger_id)
