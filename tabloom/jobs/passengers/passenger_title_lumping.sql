-- Titles merged by meaning and lumped by rank, share and count. (DuckDB)
WITH titles AS (
    SELECT passenger_id, nullif(regexp_extract(full_name, ', ([A-Za-z]+)\.', 1), '') AS title
    FROM passengers
), lumps AS (
    SELECT
        title,
        if(rank() OVER (ORDER BY count(*) DESC) <= 3, title, 'Other') AS lump_top3,
        if(100 * count(*) >= sum(count(*)) OVER (), title, 'Other') AS lump_share,
        if(count(*) >= 5, title, 'Other') AS lump_min
    FROM titles
    WHERE title IS NOT NULL
    GROUP BY title
)
SELECT
    passenger_id,
    title,
    CASE
        WHEN title IS NULL THEN 'Unknown'
        WHEN title IN ('Mr', 'Mrs', 'Master') THEN title
        WHEN title IN ('Miss', 'Mlle', 'Mme', 'Ms') THEN 'Miss'
        WHEN title IN ('Don', 'Sir', 'Jonkheer', 'Lady') THEN 'Noble'
        WHEN title IN ('Capt', 'Col', 'Major') THEN 'Military'
        WHEN title = 'Dr' THEN 'Doctor'
        WHEN title = 'Rev' THEN 'Clergy'
        ELSE 'Other'
    END AS collapsed,
    lump_top3,
    lump_share,
    lump_min
FROM titles LEFT JOIN lumps USING (title)
