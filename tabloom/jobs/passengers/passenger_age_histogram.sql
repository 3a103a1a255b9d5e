-- Passengers per fate and age bin, empty bins included. (DuckDB)
WITH ages AS (
    SELECT
        survived,
        min(age) OVER () AS low,
        (max(age) OVER () - low) / 30 AS width,
        if(width = 0, 1, least(1 + floor((age - low) / width), 30)) AS own_bin
    FROM passengers
    WHERE isfinite(age) AND survived IN (0, 1)
)
SELECT
    survived,
    bin::INT AS bin,
    low + (bin - 1) * width AS bin_start,
    bin_start + width AS bin_end,
    count(*) FILTER (own_bin = bin) AS n,
    n / count(*) AS share
FROM (SELECT *, unnest(generate_series(1, 30)) AS bin FROM ages)
GROUP BY survived, bin, low, width
