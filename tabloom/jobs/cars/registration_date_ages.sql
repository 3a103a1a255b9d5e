-- Hand-typed registration dates, and ages as of 3 July 2023. (DuckDB)
WITH parsed AS (
    SELECT
        listing_id,
        CASE
            WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(text, '%Y-%m-%d')
            WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(text, '%m/%d/%Y')
            WHEN text SIMILAR TO '[A-Za-z]+ \d\d?,? \d{4}'
                THEN try_strptime(replace(text, ',', ''), ['%B %d %Y', '%b %d %Y'])
            WHEN text SIMILAR TO '\d\d? [A-Za-z]+ \d{4}'
                THEN try_strptime(text, ['%d %B %Y', '%d %b %Y'])
            WHEN text SIMILAR TO '\d\d?\.\d\d?\.\d\d' THEN try_strptime(text, '%d.%m.%y')
        END::DATE AS registered_on,
        DATE '2023-07-03' AS today
    FROM (SELECT listing_id, trim(first_registered, ' ') AS text FROM used_cars)
), aged AS (
    SELECT
        *,
        CASE WHEN registered_on <= today THEN datesub('year', registered_on, today) END::INT AS k,
        (registered_on + to_years(k))::DATE AS anniversary,
        (registered_on + to_years(k + 1))::DATE AS next_anniversary
    FROM parsed
)
SELECT
    listing_id,
    registered_on,
    (today - registered_on)::INT AS age_days,
    age_days / 365.25 AS duration_years,
    k AS whole_years,
    k + (today - anniversary) / (next_anniversary - anniversary) AS calendar_years
FROM aged
