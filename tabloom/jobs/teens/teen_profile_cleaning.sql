-- Gender coded with an unknown level, and ages filled from the school year. (DuckDB)
WITH cleaned AS (
    SELECT
        profile_id,
        gradyear,
        if(gender IN ('F', 'M'), gender, 'gender_unknown') AS gender,
        CASE WHEN age BETWEEN 13 AND 20 THEN age END AS age_clean
    FROM teen_profiles
)
SELECT
    profile_id,
    gender,
    (gender = 'F')::INT AS gender_f,
    (gender = 'M')::INT AS gender_m,
    (gender = 'gender_unknown')::INT AS gender_unknown,
    age_clean,
    coalesce(age_clean, avg(age_clean) OVER (PARTITION BY gradyear)) AS age_mean_filled,
    coalesce(age_clean, median(age_clean) OVER (PARTITION BY gradyear)) AS age_median_filled
FROM cleaned
