-- Every measure on the 0-1 range and as a z-score. (DuckDB)
WITH measured AS (
    SELECT biopsy_id, measure, CASE WHEN isfinite(value) THEN value END AS value
    FROM biopsies UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('_(mean|se|worst)$')))
)
SELECT
    biopsy_id,
    measure,
    (value - min(value) OVER m) / nullif(max(value) OVER m - min(value) OVER m, 0) AS range_scaled,
    CASE WHEN min(value) OVER m < max(value) OVER m
        THEN (value - avg(value) OVER m) / stddev_samp(value) OVER m
    END AS z_score
FROM measured
WINDOW m AS (PARTITION BY measure)
