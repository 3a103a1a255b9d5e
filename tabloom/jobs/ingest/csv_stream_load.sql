-- Loaded, incomplete and rejected lines per file, in one batch. A layout has one letter per field:
-- text, number or logical. (DuckDB)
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
), layouts (folder, layout) AS (
    VALUES
        ('patients', 'tnlttt'),
        ('medical', 'ntnnttn'),
        ('concrete', repeat('n', 9)),
        ('mushrooms', repeat('t', 12)),
        ('redwines', repeat('n', 12)),
        ('whitewines', repeat('n', 12))
), checked AS (
    SELECT
        *,
        coalesce(len(kinds) = len(layout) AND list_bool_and([
            kinds[i] = 'missing' OR layout[i] IN ('t', kinds[i][1])
            FOR i IN generate_series(1, len(kinds))
        ]), false) AS is_valid
    FROM kinded LEFT JOIN layouts USING (folder)
)
SELECT
    folder,
    file_name,
    count(*) FILTER (is_valid) AS n_loaded,
    count(*) FILTER (is_valid AND list_contains(kinds, 'missing')) AS n_incomplete,
    count(*) FILTER (NOT is_valid) AS n_rejected
FROM checked
GROUP BY folder, file_name
