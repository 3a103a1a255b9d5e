-- Column names and types of each folder, from its first header and its lines' values. (DuckDB)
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
), headers AS (
    SELECT folder, arg_min(fields, line_id) AS titles FROM lines WHERE line_no = 1 GROUP BY folder
), titled AS (
    SELECT folder, titles, generate_subscripts(titles, 1)::INT AS column_no FROM headers
), counted AS (
    SELECT
        titled.folder,
        column_no,
        regexp_replace(lower(titles[column_no]), '[\s\pZ]+', '_', 'g') AS column_name,
        count(*) FILTER (kinds[column_no] = 'missing') AS n_missing,
        count(*) FILTER (kinds[column_no] = 'logical') AS n_logical,
        count(*) FILTER (kinds[column_no] = 'number') AS n_number,
        count(*) FILTER (kinds[column_no] = 'text') AS n_text
    FROM titled LEFT JOIN kinded ON kinded.folder = titled.folder AND len(kinds) = len(titles)
    GROUP BY ALL
)
SELECT
    folder,
    column_no,
    column_name,
    CASE
        WHEN n_number + n_text = 0 THEN 'boolean'
        WHEN n_logical + n_text = 0 THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    COLUMNS('^n_')
FROM counted
