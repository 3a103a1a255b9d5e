-- The cars by model and age in whole years on 5 July 2023. (DuckDB)
WITH parsed AS (
    SELECT
        *,
        CASE
            WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(text, '%Y-%m-%d')
            WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(text, '%m/%d/%Y')
            WHEN text SIMILAR TO '[A-Za-z]+ \d\d?,? \d{4}'
                THEN try_strptime(replace(text, ',', ''), ['%B %d %Y', '%b %d %Y'])
            WHEN text SIMILAR TO '\d\d? [A-Za-z]+ \d{4}'
                THEN try_strptime(text, ['%d %B %Y', '%d %b %Y'])
            WHEN text SIMILAR TO '\d\d?\.\d\d?\.\d\d' THEN try_strptime(text, '%d.%m.%y')
        END::DATE AS registered_on,
        DATE '2023-07-05' AS today
    FROM (SELECT *, trim(first_registered, ' ') AS text FROM used_cars)
)
SELECT
    model,
    CASE WHEN registered_on <= today THEN datesub('year', registered_on, today) END::INT
        AS whole_years,
    count(*) AS n,
    median(price) AS median_price,
    avg(mileage) AS mean_mileage
FROM parsed
GROUP BY ALL
