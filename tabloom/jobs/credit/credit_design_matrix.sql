-- Complete loans as sparse rows of numbers and dummies. (DuckDB)
WITH predictors AS (
    SELECT column_name AS name, column_type = 'VARCHAR' AS is_text, row_number() OVER () AS place
    FROM (DESCRIBE SELECT * EXCLUDE (loan_id, defaulted) FROM loans)
), cells AS (
    SELECT
        loan_id,
        place,
        is_text,
        if(is_text, value, '') AS level,
        if(is_text, 1, TRY_CAST(value AS DOUBLE)) AS entry
    FROM (SELECT loan_id, COLUMNS(* EXCLUDE (loan_id, defaulted))::VARCHAR FROM loans)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (loan_id))))
    JOIN predictors USING (name)
    QUALIFY count(*) OVER (PARTITION BY loan_id) = 16
), kept AS (
    SELECT DISTINCT place, level
    FROM cells
    QUALIFY NOT is_text OR level > min(level) OVER (PARTITION BY place)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY place, level) - 1 AS number, count(*) OVER () AS total
    FROM kept
)
SELECT
    loan_id,
    max(total)::INT AS width,
    coalesce(list(number::INT ORDER BY number) FILTER (entry <> 0), []) AS indices,
    coalesce(list(entry ORDER BY number) FILTER (entry <> 0), []) AS entries
FROM cells JOIN numbered USING (place, level)
GROUP BY loan_id
