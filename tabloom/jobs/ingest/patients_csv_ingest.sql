-- Every line of the patient files with its status and typed values. (DuckDB)
WITH texts AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') || ',' AS text FROM csv_lines
), lines AS (
    SELECT
        *,
        if(text SIMILAR TO '(("([^"]|"")*"|[^",][^,]*|),)+', [
            trim(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), ' ')
            FOR piece IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ], []) AS fields
    FROM texts
), kinded AS (
    SELECT
        *,
        [
            CASE
                WHEN value IN ('', 'NA') THEN 'missing'
                WHEN upper(value) IN ('TRUE', 'FALSE', 'T', 'F') THEN 'logical'
                WHEN value SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'
                    AND isfinite(TRY_CAST(value AS DOUBLE)) THEN 'number'
                ELSE 'text'
            END
            FOR value IN fields
        ] AS kinds
    FROM lines
    WHERE line_no > 1
), checked AS (
    SELECT
        line_id,
        CASE
            WHEN len(fields) <> 6 THEN 'bad_field_count'
            WHEN kinds[2] IN ('missing', 'number') AND kinds[3] IN ('missing', 'logical') THEN 'ok'
            ELSE 'bad_value'
        END AS status,
        if(status = 'ok', [nullif(nullif(value, ''), 'NA') FOR value IN fields], []) AS v
    FROM kinded
    WHERE folder = 'patients'
)
SELECT
    line_id,
    status,
    v[1] AS subject_name,
    v[2]::DOUBLE AS temperature,
    upper(v[3]) IN ('TRUE', 'T') AS flu_status,
    CASE WHEN v[4] IN ('MALE', 'FEMALE') THEN v[4] END AS gender,
    CASE WHEN v[5] IN ('A', 'B', 'AB', 'O') THEN v[5] END AS blood_type,
    CASE WHEN v[6] IN ('MILD', 'MODERATE', 'SEVERE') THEN v[6] END AS symptoms,
    (temperature - 32) * 5 / 9 AS temp_c,
    symptoms = 'SEVERE' AS above_moderate
FROM checked
